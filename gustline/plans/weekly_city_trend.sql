-- Weekly rollup per city, weeks starting on Monday.
WITH v AS (
    SELECT c.name AS city, r.name AS region, c.lat, c.lng, f.forecast_date,
           f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum, f.wind_speed_10m_max,
           f.temp_category, f.rain_category, f.wind_category, f.risk_score
    FROM weather_detail f
    JOIN city c ON f.city_id = c.id
    JOIN admin_region r ON c.admin_id = r.id
), fv AS (SELECT * FROM v WHERE risk_score >= 0)
SELECT city, CAST(date_trunc('week', forecast_date) AS DATE) AS week_start, count(*) AS days,
       min(temperature_2m_min) AS temp_min, max(temperature_2m_max) AS temp_max,
       CAST(coalesce(sum(CAST(precipitation_sum AS DECIMAL(38,10))), 0) AS DOUBLE) AS precipitation_total,
       max(wind_speed_10m_max) AS wind_max, avg(risk_score) AS mean_risk
FROM fv GROUP BY ALL
