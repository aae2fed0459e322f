WITH runs AS (
    SELECT input_location, run_time::DATE AS score_date,
           sum(metric_value) FILTER (metric_name = 'input_row_count') AS n,
           sum(metric_value) FILTER (metric_name = 'error_row_count')
               + sum(metric_value) FILTER (metric_name = 'warning_row_count') / 2 AS penalty
    FROM (SELECT DISTINCT * FROM run_metrics) GROUP BY run_id, input_location, run_time
), days AS (
    SELECT input_location, score_date, sum(n)::BIGINT AS n, sum(penalty) AS penalty
    FROM runs WHERE n + penalty IS NOT NULL GROUP BY ALL
)
SELECT input_location, score_date, n AS input_rows, CASE WHEN n > 0 THEN 100 * (1 - penalty / n / 1.5) END AS day_score,
       CASE WHEN sum(n) OVER week > 0 THEN 100 * (1 - sum(penalty) OVER week / sum(n) OVER week / 1.5) END AS week_score
FROM days WINDOW week AS (PARTITION BY input_location ORDER BY score_date RANGE INTERVAL 6 DAYS PRECEDING)
