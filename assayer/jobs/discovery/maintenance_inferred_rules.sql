-- Range and list rules never reject the rows they were learned from, so they only add to the number of rules.
WITH cells AS (
    SELECT maintenance_id AS id,
           unnest(['maintenance_id', 'machine_id', 'maintenance_type', 'work_order_id', 'technician_note',
                   'maintenance_date', 'duration_minutes', 'cost', 'next_scheduled_date', 'ingest_date',
                   'safety_check_passed']) AS column_name,
           unnest(['text', 'text', 'text', 'text', 'text', 'ordered', 'ordered', 'ordered', 'ordered', 'ordered',
               'other'])
               AS kind,
           unnest([maintenance_id, machine_id, maintenance_type, work_order_id, technician_note,
                   maintenance_date::TEXT, duration_minutes::TEXT, cost::TEXT, next_scheduled_date::TEXT,
                   ingest_date::TEXT, safety_check_passed::TEXT]) AS value
    FROM maintenance_records
), rules AS (
    SELECT column_name, 100 * count(nullif(value, '')) >= 99 * count(*) AS required,
           kind = 'ordered' AND count(value) > 0 OR kind = 'text' AND count(DISTINCT value) BETWEEN 1 AND 10 AS bounded
    FROM cells GROUP BY column_name, kind
)
SELECT id AS maintenance_id,
       string_agg(column_name || '_present', ',' ORDER BY column_name) FILTER (required AND coalesce(value, '') = '')
           AS errors,
       errors IS NOT NULL AS quarantined, (SELECT sum(required::INT + bounded::INT)::INT FROM rules) AS rules_applied
FROM cells JOIN rules USING (column_name) GROUP BY id
