WITH runs AS (
    SELECT input_location, run_time::DATE AS run_date,
           sum(metric_value) FILTER (metric_name = 'input_row_count') AS n,
           sum(metric_value) FILTER (metric_name = 'error_row_count') AS e
    FROM (SELECT DISTINCT * FROM run_metrics) GROUP BY run_id, input_location, run_time
), days AS (
    SELECT input_location, run_date, sum(e) / sum(n) AS rate FROM runs WHERE n > 0 AND e IS NOT NULL GROUP BY ALL
), medians AS (
    SELECT input_location, run_date, median(rate) OVER (history ROWS 6 PRECEDING) AS recent_rate,
           median(rate) OVER (history ROWS BETWEEN 27 PRECEDING AND 7 PRECEDING) AS earlier_rate
    FROM days WINDOW history AS (PARTITION BY input_location ORDER BY run_date) QUALIFY row_number() OVER history > 27
)
SELECT *, CASE WHEN recent_rate > 2 * earlier_rate THEN 'up' WHEN earlier_rate > 2 * recent_rate THEN 'down'
               ELSE 'none' END AS drift
FROM medians
