-- Three-calendar-day trailing mean of each city's daily risk.
WITH v AS (
    SELECT c.name AS city, r.name AS region, c.lat, c.lng, f.forecast_date,
           f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum, f.wind_speed_10m_max,
           f.temp_category, f.rain_category, f.wind_category, f.risk_score
    FROM weather_detail f
    JOIN city c ON f.city_id = c.id
    JOIN admin_region r ON c.admin_id = r.id
), fv AS (SELECT * FROM v WHERE risk_score >= 0)
, d AS (SELECT city, forecast_date, avg(risk_score) AS day_risk FROM fv GROUP BY ALL)
SELECT a.city, a.forecast_date, any_value(a.day_risk) AS day_risk, avg(b.day_risk) AS ma3_risk, CAST(count(*) AS INTEGER) AS days_in_window
FROM d a JOIN d b ON a.city = b.city AND b.forecast_date BETWEEN a.forecast_date - 2 AND a.forecast_date
GROUP BY a.city, a.forecast_date
