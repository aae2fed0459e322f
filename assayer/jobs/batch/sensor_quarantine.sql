WITH checked AS (
    SELECT measurement_id, sensor_id, machine_id,
        nullif(concat_ws(',',
            CASE WHEN coalesce(sensor_id, '') = '' THEN 'sensor_id_missing' END,
            CASE WHEN coalesce(machine_id, '') = '' THEN 'machine_id_missing' END,
            CASE WHEN reading_timestamp > TIMESTAMP '2025-05-04 00:00:00' THEN 'reading_in_future' END,
            CASE WHEN calibration_date > reading_timestamp::DATE THEN 'calib_dt_gt_reading_ts' END,
            CASE WHEN firmware_version NOT LIKE 'v%' THEN 'firmware_version_not_starts_with_v' END), '') AS errors,
        nullif(concat_ws(',',
            CASE WHEN sensor_type = 'temperature' AND reading_value NOT BETWEEN 0 AND 100
                 THEN 'reading_value_not_in_range' END,
            CASE WHEN NOT regexp_full_match(machine_id, 'MCH-[0-9]{3}')
                THEN 'machine_id_bad_format' END), '') AS warnings
    FROM sensor_readings
)
SELECT * FROM checked WHERE errors IS NOT NULL OR warnings IS NOT NULL
