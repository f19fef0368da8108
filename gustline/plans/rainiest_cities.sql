-- Top five cities by total precipitation, summed exactly.
WITH v AS (
    SELECT c.name AS city, r.name AS region, c.lat, c.lng, f.forecast_date,
           f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum, f.wind_speed_10m_max,
           f.temp_category, f.rain_category, f.wind_category, f.risk_score
    FROM weather_detail f
    JOIN city c ON f.city_id = c.id
    JOIN admin_region r ON c.admin_id = r.id
), fv AS (SELECT * FROM v WHERE risk_score >= 0)
SELECT CAST(row_number() OVER (ORDER BY total_precipitation DESC, city) AS INTEGER) AS rank, city, total_precipitation
FROM (SELECT city, CAST(coalesce(sum(CAST(precipitation_sum AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_precipitation FROM fv GROUP BY city)
ORDER BY rank LIMIT 5
