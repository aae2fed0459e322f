SELECT measurement_id, CASE WHEN key_rows > 1 THEN 'sensor_time_not_unique' END AS errors,
       CASE WHEN id_rows > 1 THEN 'measurement_id_not_unique' END AS warnings, key_rows
FROM (
    SELECT measurement_id, count(*) OVER (PARTITION BY measurement_id) AS id_rows,
           nullif(count(reading_timestamp) OVER (PARTITION BY sensor_id, reading_timestamp), 0) AS key_rows
    FROM sensor_readings
)
