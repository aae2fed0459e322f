WITH runs AS (
    SELECT input_location, run_time::DATE AS run_date,
           sum(metric_value) FILTER (metric_name = 'input_row_count') AS n,
           sum(metric_value) FILTER (metric_name = 'error_row_count') AS e,
           sum(metric_value) FILTER (metric_name = 'warning_row_count') AS w, n + e + w IS NOT NULL AS complete
    FROM (SELECT DISTINCT * FROM run_metrics) GROUP BY run_id, input_location, run_time
)
SELECT input_location, run_date, count(*) FILTER (complete) AS complete_runs,
       count(*) FILTER (NOT complete) AS incomplete_runs, coalesce(sum(n) FILTER (complete), 0)::BIGINT AS input_rows,
       coalesce(sum(e) FILTER (complete), 0)::BIGINT AS error_rows,
       coalesce(sum(w) FILTER (complete), 0)::BIGINT AS warning_rows,
       CASE WHEN input_rows > 0 THEN error_rows / input_rows END AS error_rate,
       CASE WHEN input_rows > 0 THEN warning_rows / input_rows END AS warning_rate
FROM runs GROUP BY input_location, run_date
