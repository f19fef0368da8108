-- Riskiest city per region and date; ties to the smaller city name.
WITH v AS (
    SELECT c.name AS city, r.name AS region, c.lat, c.lng, f.forecast_date,
           f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum, f.wind_speed_10m_max,
           f.temp_category, f.rain_category, f.wind_category, f.risk_score
    FROM weather_detail f
    JOIN city c ON f.city_id = c.id
    JOIN admin_region r ON c.admin_id = r.id
), fv AS (SELECT * FROM v WHERE risk_score >= 0)
SELECT region, forecast_date, city, risk_score, cities FROM (
  SELECT region, forecast_date, city, risk_score,
         row_number() OVER (PARTITION BY region, forecast_date ORDER BY risk_score DESC, city, temperature_2m_max DESC NULLS LAST) AS rn,
         count(DISTINCT city) OVER (PARTITION BY region, forecast_date) AS cities
  FROM fv
) WHERE rn = 1
