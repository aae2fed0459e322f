SELECT measurement_id, (ingest_date - reading_timestamp::DATE)::INT AS days_late,
       CASE WHEN days_late IS NULL THEN 'no_time' WHEN days_late < 0 THEN 'future' WHEN days_late > 2 THEN 'late' END
           AS reason,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantine' END AS target
FROM sensor_readings
