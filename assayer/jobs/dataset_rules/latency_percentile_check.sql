SELECT ingest_date, count(*) FILTER (isfinite(latency_ms)) AS value_count,
       quantile_cont(latency_ms, 0.95) FILTER (isfinite(latency_ms)) AS p95,
       coalesce(round(p95, 6) > 950, false) AS failed, CASE WHEN failed THEN count(*) ELSE 0 END AS flagged_rows
FROM sensor_readings GROUP BY ingest_date
