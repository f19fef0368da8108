-- Folded names (trimmed, spaces collapsed, NFC, lower case) with several variants.
WITH f AS (SELECT *, lower(nfc_normalize(trim(regexp_replace(city, '\s+', ' ', 'g')))) AS folded_name FROM locations)
SELECT folded_name, count(DISTINCT city) AS spellings, count(DISTINCT (admin_name, lat, lng)) AS places, count(*) AS rows
FROM f GROUP BY folded_name HAVING count(DISTINCT (city, admin_name, lat, lng)) > 1
