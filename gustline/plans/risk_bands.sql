-- Risk band of every stored fact.
SELECT id, risk_score, CASE WHEN risk_score IS NULL THEN NULL WHEN risk_score > 50 THEN 'extreme' WHEN risk_score > 20 THEN 'moderate' ELSE 'low' END AS band FROM weather_detail
