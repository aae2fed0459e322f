WITH readings AS (
    SELECT *, ingest_date < DATE '2025-04-01' AS is_old FROM sensor_readings
), numbers(is_old, column_name, value) AS (
    SELECT is_old, unnest(['reading_value', 'battery_level', 'latency_ms']),
           unnest([reading_value, battery_level, latency_ms])
    FROM readings
), texts(is_old, column_name, value) AS (
    SELECT is_old, unnest(['sensor_id', 'machine_id', 'sensor_type', 'facility_zone', 'firmware_version']),
           unnest([sensor_id, machine_id, sensor_type, facility_zone, firmware_version])
    FROM readings
), missing(is_old, column_name, failed) AS (
    SELECT is_old, column_name, value IS NULL FROM numbers
    UNION ALL SELECT is_old, column_name, coalesce(value, '') = '' FROM texts
    UNION ALL SELECT is_old, unnest(['reading_timestamp', 'calibration_date', 'is_active']),
                     unnest([reading_timestamp IS NULL, calibration_date IS NULL, is_active IS NULL]) FROM readings
), verdicts AS (
    SELECT column_name, 'present' AS rule_kind, is_old, failed FROM missing
    WHERE column_name IN (
        SELECT column_name FROM missing WHERE is_old GROUP BY column_name
            HAVING 100 * count(*) FILTER (failed) <= count(*)
    )
    UNION ALL
    SELECT column_name, 'in_range', is_old, value NOT BETWEEN lowest AND highest FROM numbers
    JOIN (
        SELECT column_name, min(value) AS lowest, max(value) AS highest
        FROM numbers WHERE is_old AND isfinite(value) GROUP BY column_name
    ) USING (column_name)
    UNION ALL
    SELECT column_name, 'in_list', is_old, NOT list_contains(allowed, value) FROM texts
    JOIN (
        SELECT column_name, list(DISTINCT value) AS allowed
        FROM texts WHERE is_old AND value IS NOT NULL GROUP BY column_name HAVING len(allowed) <= 10
    ) USING (column_name)
)
SELECT column_name, rule_kind, count(*) FILTER (failed AND is_old) AS old_failed,
       count(*) FILTER (failed AND NOT is_old) AS new_failed,
       new_failed / nullif(count(*) FILTER (NOT is_old), 0) AS new_failure_rate
FROM verdicts GROUP BY column_name, rule_kind
