SELECT *, coalesce(machine_stddev > 3, false) AS failed
FROM (
    SELECT measurement_id, machine_id,
           stddev_samp(reading_value) FILTER (sensor_type = 'temperature' AND isfinite(reading_value))
               OVER (PARTITION BY machine_id, sensor_type) AS machine_stddev
    FROM sensor_readings
)
