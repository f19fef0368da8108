-- Runs of consecutive alert dates per city.
WITH v AS (
    SELECT c.name AS city, r.name AS region, c.lat, c.lng, f.forecast_date,
           f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum, f.wind_speed_10m_max,
           f.temp_category, f.rain_category, f.wind_category, f.risk_score
    FROM weather_detail f
    JOIN city c ON f.city_id = c.id
    JOIN admin_region r ON c.admin_id = r.id
), fv AS (SELECT * FROM v WHERE risk_score >= 0)
, d AS (SELECT city, forecast_date, max(risk_score) AS risk FROM fv WHERE risk_score > 20 GROUP BY ALL),
i AS (SELECT *, forecast_date - CAST(row_number() OVER (PARTITION BY city ORDER BY forecast_date) AS INTEGER) AS island FROM d)
SELECT city, min(forecast_date) AS start_date, max(forecast_date) AS end_date,
       CAST(max(forecast_date) - min(forecast_date) + 1 AS INTEGER) AS days, max(risk) AS max_risk
FROM i GROUP BY city, island
