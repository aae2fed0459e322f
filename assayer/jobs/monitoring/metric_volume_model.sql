WITH days AS (
    SELECT input_location, run_time::DATE AS run_date, sum(metric_value)::BIGINT AS actual_rows
    FROM (SELECT DISTINCT * FROM run_metrics)
    WHERE metric_name = 'input_row_count' AND metric_value IS NOT NULL GROUP BY ALL
), training AS (
    SELECT * FROM days WHERE run_date < DATE '2025-04-17'
), tables AS (
    SELECT input_location, median(actual_rows) AS overall FROM training GROUP BY ALL HAVING count(*) >= 28
), weekdays AS (
    SELECT input_location AS location, dayofweek(run_date) AS day_no, median(actual_rows) AS usual
        FROM training GROUP BY ALL
)
SELECT input_location, run_date, actual_rows, greatest(coalesce(usual, overall), 0) AS expected_rows,
       actual_rows NOT BETWEEN expected_rows / 2 AND expected_rows * 2 AS is_anomaly
FROM days JOIN tables USING (input_location)
LEFT JOIN weekdays ON location = input_location AND day_no = dayofweek(run_date)
WHERE run_date >= DATE '2025-04-17'
