WITH flags AS (
    SELECT event_id, ts IS NULL AS ts_missing, user_id IS NULL AS user_id_missing,
        coalesce(event_type, '') = '' AS event_type_missing,
        lower(event_type) NOT IN ('view', 'click', 'signup', 'purchase', 'error') AS event_type_unknown,
        event_type = 'purchase' AND coalesce(value, 0) < 0.5 AS purchase_without_value,
        try(json_extract(props, '$.k')::BIGINT) NOT BETWEEN 1 AND 99 AS slot_not_in_range,
        event_type = 'signup' AND isodow(ts) = 7 AND hour(ts) < 4 AS signup_during_maintenance
    FROM events
), rules(check_category, rule_name, criticality) AS (
    VALUES ('completeness', 'ts_missing', 'error'), ('completeness', 'user_id_missing', 'error'),
           ('completeness', 'event_type_missing', 'error'), ('validity', 'event_type_unknown', 'error'),
           ('accuracy', 'purchase_without_value', 'error'), ('validity', 'slot_not_in_range', 'warn'),
           ('timeliness', 'signup_during_maintenance', 'warn')
)
SELECT check_category, rule_name, criticality, count(*) FILTER (failed) AS failed_rows
FROM rules LEFT JOIN (UNPIVOT flags ON COLUMNS(* EXCLUDE event_id) INTO NAME rule_name VALUE failed) USING (rule_name)
GROUP BY ALL
