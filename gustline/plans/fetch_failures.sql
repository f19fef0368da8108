-- Failed fetches once per src_seq with a failure kind.
SELECT DISTINCT src_seq, run_date, city, fetched_at, http_status, error,
  CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 429 THEN 'rate_limited'
       WHEN http_status BETWEEN 400 AND 499 THEN 'client' WHEN http_status BETWEEN 500 AND 599 THEN 'server'
       WHEN http_status = 200 AND daily IS NULL THEN 'empty' ELSE 'other' END AS kind
FROM forecast_fetches WHERE NOT coalesce(http_status = 200 AND daily IS NOT NULL, false)
