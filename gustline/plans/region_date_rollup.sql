-- Risk totals per region and date, per region, and overall.
WITH v AS (
    SELECT c.name AS city, r.name AS region, c.lat, c.lng, f.forecast_date,
           f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum, f.wind_speed_10m_max,
           f.temp_category, f.rain_category, f.wind_category, f.risk_score
    FROM weather_detail f
    JOIN city c ON f.city_id = c.id
    JOIN admin_region r ON c.admin_id = r.id
), fv AS (SELECT * FROM v WHERE risk_score >= 0)
SELECT 'region_date' AS level, region, forecast_date, count(*) AS rows, avg(risk_score) AS mean_risk, max(risk_score) AS max_risk FROM fv GROUP BY region, forecast_date
UNION ALL
SELECT 'region', region, NULL, count(*), avg(risk_score), max(risk_score) FROM fv GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, count(*), avg(risk_score), max(risk_score) FROM fv
