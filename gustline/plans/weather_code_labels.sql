-- Weather code label of every stored fact.
SELECT id, weather_code, CASE weather_code WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear' WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast'
  WHEN 45 THEN 'Fog' WHEN 48 THEN 'Depositing rime fog' WHEN 51 THEN 'Light drizzle' WHEN 53 THEN 'Moderate drizzle'
  WHEN 55 THEN 'Dense drizzle' WHEN 56 THEN 'Light freezing drizzle' WHEN 57 THEN 'Dense freezing drizzle'
  WHEN 61 THEN 'Slight rain' WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain' WHEN 66 THEN 'Light freezing rain'
  WHEN 67 THEN 'Heavy freezing rain' WHEN 71 THEN 'Slight snow fall' WHEN 73 THEN 'Moderate snow fall'
  WHEN 75 THEN 'Heavy snow fall' WHEN 77 THEN 'Snow grains' WHEN 80 THEN 'Slight rain showers'
  WHEN 81 THEN 'Moderate rain showers' WHEN 82 THEN 'Violent rain showers' WHEN 85 THEN 'Slight snow showers'
  WHEN 86 THEN 'Heavy snow showers' WHEN 95 THEN 'Thunderstorm' WHEN 96 THEN 'Thunderstorm with slight hail'
  WHEN 99 THEN 'Thunderstorm with heavy hail' END AS label FROM weather_detail
