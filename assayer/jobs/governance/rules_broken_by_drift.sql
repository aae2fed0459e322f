WITH decisions AS (
    SELECT *, CASE WHEN json_valid(arguments) THEN arguments ELSE 'null' END::JSON AS document
    FROM rule_history WHERE env = 'prod' AND status IN ('approved', 'deprecated')
    QUALIFY row_number() OVER (PARTITION BY rule_set, rule_name ORDER BY changed_at DESC, change_id DESC) = 1
), targets AS (
    SELECT rule_set, rule_name, coalesce(criticality, 'error') AS criticality,
           unnest(list_distinct(CASE WHEN json_type(document, '$.columns') = 'ARRAY'
                                     THEN json_extract_string(document, '$.columns[*]')
                                     ELSE [json_extract_string(document, '$.column')] END)) AS column_name
    FROM decisions WHERE status = 'approved'
), dated AS (
    SELECT *, (
        SELECT max(captured_at) FROM schema_snapshots
        WHERE table_name = rule_set AND starts_with(lower(field_path) || '.', lower(column_name) || '.')
    ) AS last_seen_at
    FROM targets WHERE regexp_full_match(column_name, '\w+(\.\w+)*')
)
SELECT dated.* FROM dated
JOIN (SELECT table_name, max(captured_at) AS latest_at FROM schema_snapshots GROUP BY ALL) ON table_name = rule_set
WHERE last_seen_at IS DISTINCT FROM latest_at
