WITH failed AS (
    SELECT sensor_id, 'sensor_reading_check' AS rule_name, 'one of the sensor reading is greater than limit' AS message
    FROM sensor_readings LEFT JOIN sensor_specs USING (sensor_id)
    GROUP BY sensor_id HAVING bool_or(reading_value > coalesce(min_threshold, 100))
)
SELECT measurement_id, sensor_id, rule_name, message FROM sensor_readings LEFT JOIN failed USING (sensor_id)
