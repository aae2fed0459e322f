WITH runs AS (
    SELECT coalesce(data_domain, 'unassigned') AS data_domain, input_location,
           sum(metric_value) FILTER (metric_name = 'input_row_count') AS n,
           sum(metric_value) FILTER (metric_name = 'error_row_count') AS e,
           sum(metric_value) FILTER (metric_name = 'warning_row_count') AS w
    FROM (SELECT DISTINCT * FROM run_metrics) GROUP BY 1, run_id, input_location, run_time
)
SELECT CASE grouping(data_domain, input_location) WHEN 0 THEN 'table' WHEN 1 THEN 'domain' ELSE 'overall' END AS level,
       data_domain, input_location, count(DISTINCT input_location) AS table_count,
       coalesce(sum(n), 0)::BIGINT AS input_rows, coalesce(sum(e), 0)::BIGINT AS error_rows,
       coalesce(sum(w), 0)::BIGINT AS warning_rows,
       CASE WHEN input_rows > 0 THEN 100 * (1 - (error_rows + warning_rows / 2) / input_rows / 1.5) END AS score
FROM runs WHERE n + e + w IS NOT NULL GROUP BY ROLLUP (data_domain, input_location)
