WITH verdicts AS (
    SELECT ingest_date, sensor_id, nullif(machine_id, '') AS machine,
           unnest(['sensor_id_missing', 'machine_id_missing', 'temperature_range', 'battery_range']) AS rule_name,
           unnest(['error', 'error', 'warn', 'warn']) AS criticality,
           unnest([coalesce(sensor_id, '') = '', coalesce(machine_id, '') = '',
                   sensor_type = 'temperature' AND reading_value NOT BETWEEN 0 AND 100,
                   battery_level NOT BETWEEN 0 AND 100]) AS failed
    FROM sensor_readings
), issues AS (
    SELECT *, count(machine) OVER (PARTITION BY ingest_date, rule_name, machine) AS machine_issues
    FROM verdicts WHERE failed
)
SELECT ingest_date, rule_name, criticality, count(*) AS issues, count(DISTINCT sensor_id) AS sensors,
       first(machine ORDER BY machine_issues DESC, machine) AS top_machine, max(machine_issues) AS top_machine_issues
FROM issues GROUP BY ingest_date, rule_name, criticality
