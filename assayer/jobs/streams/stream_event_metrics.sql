WITH flags AS (
    SELECT event_id, ts IS NULL AS ts_missing, user_id IS NULL AS user_id_missing,
        coalesce(event_type, '') = '' AS event_type_missing,
        lower(event_type) NOT IN ('view', 'click', 'signup', 'purchase', 'error') AS event_type_unknown,
        event_type = 'purchase' AND coalesce(value, 0) < 0.5 AS purchase_without_value,
        try(json_extract(props, '$.k')::BIGINT) NOT BETWEEN 1 AND 99 AS slot_not_in_range,
        event_type = 'signup' AND isodow(ts) = 7 AND hour(ts) < 4 AS signup_during_maintenance
    FROM events
), checked AS (
    SELECT (ts_missing OR user_id_missing OR event_type_missing OR event_type_unknown OR purchase_without_value) IS TRUE
               AS has_error,
           (slot_not_in_range OR signup_during_maintenance) IS TRUE AS has_warning
    FROM flags
)
SELECT count(*) AS input_row_count, count(*) FILTER (has_error) AS error_row_count,
       count(*) FILTER (has_warning) AS warning_row_count, count(*) FILTER (NOT has_error) AS valid_row_count,
       count(*) FILTER (NOT has_error) AS silver_rows, count(*) FILTER (has_error OR has_warning) AS quarantine_rows
FROM checked
