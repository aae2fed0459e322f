SELECT measurement_id, sensor_id,
       CASE WHEN max(reading_value) OVER (PARTITION BY sensor_id) > 100 THEN 'sensor_reading_exceeded' END AS errors
FROM sensor_readings
