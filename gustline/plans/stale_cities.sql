-- Cities whose newest fact lags the newest date by more than 3 days, or with no fact.
WITH l AS (SELECT city_id, max(forecast_date) AS last_forecast_date FROM weather_detail GROUP BY city_id),
a AS (SELECT max(forecast_date) AS as_of FROM weather_detail)
SELECT c.id AS city_id, c.name AS city, r.name AS region, l.last_forecast_date,
       CAST(a.as_of - l.last_forecast_date AS INTEGER) AS days_behind
FROM city c LEFT JOIN admin_region r ON c.admin_id = r.id LEFT JOIN l ON l.city_id = c.id, a
WHERE l.last_forecast_date IS NULL OR a.as_of - l.last_forecast_date > 3
