WITH runs AS (
    SELECT input_location, run_time::DATE AS run_date,
           sum(metric_value) FILTER (metric_name = 'input_row_count') AS n,
           sum(metric_value) FILTER (metric_name = 'error_row_count') AS e
    FROM (SELECT DISTINCT * FROM run_metrics) GROUP BY run_id, input_location, run_time
), days AS (
    SELECT input_location, run_date, sum(e) / sum(n) AS error_rate,
           list(sum(e) / sum(n)) OVER (
               PARTITION BY input_location ORDER BY run_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM runs WHERE n > 0 AND e IS NOT NULL GROUP BY input_location, run_date
)
SELECT input_location, run_date, error_rate,
       CASE WHEN len(earlier) >= 7
           THEN if(list_unique(earlier) = 1, earlier[1], list_avg(earlier)) END AS baseline_mean,
       baseline_mean + if(list_unique(earlier) = 1, 0, 3 * list_stddev_samp(earlier)) AS upper_limit,
       coalesce(error_rate > upper_limit, false) AS is_spike
FROM days
