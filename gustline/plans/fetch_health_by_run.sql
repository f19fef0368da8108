-- Per run: attempts, successes, failures by kind, cities served, success rate.
WITH f AS (SELECT DISTINCT src_seq, run_date, city, http_status, daily IS NOT NULL AS has_daily FROM forecast_fetches)
SELECT run_date, count(*) AS attempts,
  count(*) FILTER (WHERE http_status = 200 AND has_daily) AS succeeded,
  count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
  count(*) FILTER (WHERE http_status = 429) AS rate_limited,
  count(*) FILTER (WHERE http_status BETWEEN 400 AND 499 AND http_status <> 429) AS client_errors,
  count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
  count(DISTINCT city) FILTER (WHERE http_status = 200 AND has_daily) AS cities_ok,
  CAST(count(*) FILTER (WHERE http_status = 200 AND has_daily) AS DOUBLE) / count(*) AS success_rate
FROM f GROUP BY run_date
