-- City-days in an extreme temperature, rain or wind band.
WITH v AS (
    SELECT c.name AS city, r.name AS region, c.lat, c.lng, f.forecast_date,
           f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum, f.wind_speed_10m_max,
           f.temp_category, f.rain_category, f.wind_category, f.risk_score
    FROM weather_detail f
    JOIN city c ON f.city_id = c.id
    JOIN admin_region r ON c.admin_id = r.id
), fv AS (SELECT * FROM v WHERE risk_score >= 0)
SELECT city, region, forecast_date, risk_score, hazards FROM (
  SELECT *, CAST((coalesce(temp_category = 'Extreme Hot', false))::INT + (coalesce(temp_category = 'Extreme Freezing', false))::INT
        + (coalesce(rain_category = 'Extreme Rain', false))::INT + (coalesce(wind_category = 'Severe Storm', false))::INT AS INTEGER) AS hazards
  FROM fv
) WHERE hazards > 0
