WITH checked AS (
    SELECT measurement_id, sensor_id, coalesce(lowest, 100) AS effective_threshold,
           CASE WHEN lowest IS NULL THEN 'unknown_sensor' END AS errors,
           CASE WHEN reading_value > effective_threshold THEN 'above_limit' END AS warnings
    FROM sensor_readings
    LEFT JOIN (SELECT sensor_id, min(coalesce(min_threshold, 100)) AS lowest FROM sensor_specs GROUP BY sensor_id)
    USING (sensor_id)
)
SELECT * FROM checked WHERE errors IS NOT NULL OR warnings IS NOT NULL
