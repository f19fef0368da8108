-- Cities ranked within their region by mean risk; ties share a rank.
WITH v AS (
    SELECT c.name AS city, r.name AS region, c.lat, c.lng, f.forecast_date,
           f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum, f.wind_speed_10m_max,
           f.temp_category, f.rain_category, f.wind_category, f.risk_score
    FROM weather_detail f
    JOIN city c ON f.city_id = c.id
    JOIN admin_region r ON c.admin_id = r.id
), fv AS (SELECT * FROM v WHERE risk_score >= 0)
, m AS (SELECT region, city, avg(risk_score) AS mean_risk FROM fv GROUP BY ALL)
SELECT region, city, mean_risk, CAST(rank() OVER (PARTITION BY region ORDER BY mean_risk DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY region) AS cities
FROM m
