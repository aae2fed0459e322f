WITH lines AS (
    SELECT line_id, string_split(line_text, ',') AS f FROM landed_csv WHERE feed = 'machine_log' AND line_no > 1
), log AS (
    SELECT line_id, nullif(f[1], '') AS id, nullif(f[2], '') AS product, nullif(f[3], '') AS kind,
           try_cast(f[4] AS DOUBLE) AS temperature, try_cast(f[5] AS DECIMAL(34, 14)) AS torque,
           try_cast(f[6] AS BIGINT) AS wear, try_cast(f[7] AS BIGINT) AS failure
    FROM lines
    WHERE len(f) = 7
      AND regexp_full_match(f[4], '(-?[0-9]{1,18}(\.[0-9]+)?)?')
          AND regexp_full_match(f[5], '(-?[0-9]{1,18}(\.[0-9]+)?)?')
      AND regexp_full_match(f[6], '(-?[0-9]{1,18})?') AND regexp_full_match(f[7], '(-?[0-9]{1,18})?')
)
SELECT line_id, 'SEN-' || id AS sensor_id, product AS machine_id, temperature AS reading_value,
       try_cast(trunc(torque) AS INT) AS battery_level,
       CASE kind WHEN 'L' THEN 'Zone-A' WHEN 'M' THEN 'Zone-B' ELSE 'Zone-C' END AS facility_zone,
       failure = 0 AS is_active, 'v' || kind || '.1' AS firmware_version, 'MTN-' || id AS maintenance_id,
       CASE WHEN failure = 1 THEN 'corrective' ELSE 'preventive' END AS maintenance_type,
       DATE '2025-05-01' - (wear % 30)::INT AS maintenance_date, try_cast(wear AS INT) AS duration_minutes,
       try_cast(round(torque * 10, 2) AS DECIMAL(10, 2)) AS cost
FROM log
