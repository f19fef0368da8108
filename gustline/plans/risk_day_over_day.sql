-- Change of each city's daily risk from its previous stored date.
WITH v AS (
    SELECT c.name AS city, r.name AS region, c.lat, c.lng, f.forecast_date,
           f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum, f.wind_speed_10m_max,
           f.temp_category, f.rain_category, f.wind_category, f.risk_score
    FROM weather_detail f
    JOIN city c ON f.city_id = c.id
    JOIN admin_region r ON c.admin_id = r.id
), fv AS (SELECT * FROM v WHERE risk_score >= 0)
, d AS (SELECT city, forecast_date, avg(risk_score) AS day_risk FROM fv GROUP BY ALL)
SELECT city, forecast_date, day_risk,
       lag(forecast_date) OVER w AS prev_date, lag(day_risk) OVER w AS prev_risk, day_risk - lag(day_risk) OVER w AS change
FROM d WINDOW w AS (PARTITION BY city ORDER BY forecast_date)
