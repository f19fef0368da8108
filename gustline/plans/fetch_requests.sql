-- Request list: one per listed location, invalid coordinates flagged.
SELECT city, lat, lng, coalesce(admin_name, '') AS admin_name, lat IS NOT NULL AND lng IS NOT NULL AS valid FROM locations
