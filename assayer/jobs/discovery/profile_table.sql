-- The row without a measurement_id counts for nothing, but keeps every column in the result of an empty table.
WITH readings AS (
    FROM sensor_readings UNION ALL BY NAME SELECT NULL AS measurement_id
), numbers AS (
    SELECT measurement_id AS id,
           unnest(['measurement_id', 'reading_value', 'battery_level', 'latency_ms']) AS column_name,
           unnest([measurement_id, reading_value, battery_level, latency_ms]) AS value
    FROM readings
), others AS (
    SELECT measurement_id AS id,
           unnest(['sensor_id', 'machine_id', 'sensor_type', 'facility_zone', 'firmware_version',
                   'reading_timestamp', 'calibration_date', 'ingest_date', 'is_active']) AS column_name,
           unnest([sensor_id, machine_id, sensor_type, facility_zone, firmware_version,
                   reading_timestamp::TEXT, calibration_date::TEXT, ingest_date::TEXT, is_active::TEXT]) AS value
    FROM readings
)
SELECT column_name, count(id) AS row_count, count(id) - count(value) AS null_count, 0 AS empty_count,
       count(DISTINCT value) AS distinct_count, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean,
       stddev_samp(x) AS stddev, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS x FROM numbers) GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(id) AS row_count, count(id) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       min(shown) AS min_text, max(shown) AS max_text
FROM (
    SELECT *, CASE column_name WHEN 'is_active' THEN NULL
        WHEN 'reading_timestamp' THEN value[:19] ELSE value END AS shown
    FROM others
) GROUP BY column_name
