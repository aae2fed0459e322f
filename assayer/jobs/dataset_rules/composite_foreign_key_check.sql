SELECT measurement_id, sensor_id, machine_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM sensor_specs s
        WHERE s.sensor_id = r.sensor_id) THEN 'unknown_sensor' END AS errors,
    CASE WHEN machine_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM sensor_specs s WHERE s.sensor_id = r.sensor_id AND s.machine_id = r.machine_id)
         THEN 'foreign_key_check_on_composite_key' END AS warnings
FROM sensor_readings r
