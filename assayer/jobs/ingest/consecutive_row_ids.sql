SELECT row_number() OVER (ORDER BY reading_timestamp NULLS FIRST, measurement_id) AS row_id,
       measurement_id, reading_timestamp
FROM sensor_readings
