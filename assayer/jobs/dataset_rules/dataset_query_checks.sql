SELECT measurement_id,
    (SELECT CASE WHEN 100 * count(*) FILTER (sensor_id NOT IN (SELECT sensor_id FROM sensor_specs)) > 5 * count(*)
                 THEN 'few_unknown_sensors' END FROM sensor_readings) AS errors,
    (SELECT CASE WHEN bool_or(sensor_id NOT IN (SELECT sensor_id FROM sensor_readings))
                 THEN 'silent_sensors' END FROM sensor_specs) AS warnings
FROM sensor_readings
