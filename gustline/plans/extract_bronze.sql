-- Successful fetches once per src_seq, location columns and payload text unchanged.
SELECT DISTINCT src_seq, run_date, fetched_at, city, admin_name, lat, lng, daily
FROM forecast_fetches WHERE http_status = 200 AND daily IS NOT NULL
