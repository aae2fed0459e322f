SELECT ingest_date, count(*) AS input_rows,
       count(*) FILTER (coalesce(sensor_id, '') = '' OR coalesce(machine_id, '') = '') AS error_rows,
       count(*) FILTER (sensor_type = 'temperature' AND reading_value NOT BETWEEN 0 AND 100) AS warning_rows,
       count(*) AS stored_rows
FROM sensor_readings GROUP BY ingest_date
