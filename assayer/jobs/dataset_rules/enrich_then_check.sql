SELECT *, coalesce(reading_value > effective_threshold, false) AS failed
FROM (
    SELECT measurement_id, sensor_id, reading_value,
           coalesce((SELECT min(coalesce(min_threshold, 100)) FROM sensor_specs s WHERE s.sensor_id = r.sensor_id), 100)
               AS effective_threshold
    FROM sensor_readings r
)
