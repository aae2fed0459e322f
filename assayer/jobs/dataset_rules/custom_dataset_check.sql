WITH sensors AS (
    SELECT sensor_id,
        CASE WHEN bool_or(reading_value > coalesce(min_threshold, 100)) THEN 'sensor_reading_exceeded' END AS errors,
        CASE WHEN bool_or(reading_value > coalesce(min_threshold, 50)) THEN 'sensor_reading_high' END AS warnings
    FROM sensor_readings LEFT JOIN sensor_specs USING (sensor_id) GROUP BY sensor_id
)
SELECT measurement_id, sensor_id, errors, warnings FROM sensor_readings JOIN sensors USING (sensor_id)
