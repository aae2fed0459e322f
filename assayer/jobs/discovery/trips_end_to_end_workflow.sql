WITH nulls AS (
    UNPIVOT (SELECT trip_id AS id, COLUMNS(*) IS NULL FROM taxi_trips)
    ON COLUMNS(* EXCLUDE id) INTO NAME column_name VALUE is_null
), numbers AS (
    UNPIVOT (SELECT trip_id AS id, trip_distance, COLUMNS('itude$|_amount$') FROM taxi_trips)
    ON COLUMNS(* EXCLUDE id) INTO NAME column_name VALUE value
), limits AS (
    SELECT column_name, greatest(min(value), avg(value) - 3 * stddev_samp(value)) AS min_limit,
           least(max(value), avg(value) + 3 * stddev_samp(value)) AS max_limit
    FROM numbers WHERE isfinite(value) GROUP BY column_name HAVING count(*) >= 2
), verdicts AS (
    SELECT id, column_name, 'in_range' AS rule_kind, min_limit, max_limit,
           value NOT BETWEEN min_limit AND max_limit AS failed
    FROM numbers JOIN limits USING (column_name)
    UNION ALL
    SELECT id, column_name, 'present', NULL, NULL, is_null FROM nulls
    QUALIFY 100 * sum(is_null::INT) OVER (PARTITION BY column_name) <= count(*) OVER (PARTITION BY column_name)
)
SELECT column_name, rule_kind, min_limit, max_limit, count(*) FILTER (failed) AS failed_rows,
       (SELECT count(DISTINCT id) FROM verdicts WHERE failed) AS quarantined_rows
FROM verdicts GROUP BY column_name, rule_kind, min_limit, max_limit
