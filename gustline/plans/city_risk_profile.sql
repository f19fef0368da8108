-- Per city and region: days in each risk band, mean and peak risk.
WITH v AS (
    SELECT c.name AS city, r.name AS region, c.lat, c.lng, f.forecast_date,
           f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum, f.wind_speed_10m_max,
           f.temp_category, f.rain_category, f.wind_category, f.risk_score
    FROM weather_detail f
    JOIN city c ON f.city_id = c.id
    JOIN admin_region r ON c.admin_id = r.id
), fv AS (SELECT * FROM v WHERE risk_score >= 0)
SELECT city, region, count(*) FILTER (WHERE risk_score <= 20) AS low_days,
       count(*) FILTER (WHERE risk_score > 20 AND risk_score <= 50) AS moderate_days,
       count(*) FILTER (WHERE risk_score > 50) AS extreme_days, avg(risk_score) AS mean_risk, max(risk_score) AS max_risk
FROM fv GROUP BY ALL
