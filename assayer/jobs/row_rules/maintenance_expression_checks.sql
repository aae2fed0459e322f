SELECT maintenance_id,
    nullif(concat_ws(',',
        CASE WHEN next_scheduled_date <= maintenance_date THEN 'next_not_after_done' END,
        CASE WHEN maintenance_date > ingest_date + 3 THEN 'done_after_ingest' END,
        CASE WHEN duration_minutes < 0 OR cost < 0 THEN 'negative_effort' END), '') AS errors,
    nullif(concat_ws(',',
        CASE WHEN duration_minutes > 0 AND cost > 10 * duration_minutes::BIGINT THEN 'costly' END,
        CASE WHEN regexp_matches(maintenance_type, '[A-Z]') THEN 'type_not_lower_case' END,
        CASE WHEN work_order_id NOT LIKE 'WO-%' THEN 'work_order_format' END,
        CASE WHEN maintenance_type = 'corrective' AND safety_check_passed IS NOT TRUE THEN 'safety_not_confirmed' END
    ), '') AS warnings
FROM maintenance_records
