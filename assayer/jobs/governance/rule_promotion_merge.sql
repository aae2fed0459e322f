WITH functions(check_function, required) AS (
    VALUES ('is_not_null', ['column']), ('is_not_null_and_not_empty', ['column']),
        ('is_in_list', ['column', 'allowed']),
           ('is_in_range', ['column', 'min_limit', 'max_limit']), ('is_not_less_than', ['column', 'limit']),
           ('is_not_greater_than', ['column', 'limit']), ('regex_match', ['column', 'regex']),
           ('sql_expression', ['expression']), ('is_unique', ['columns'])
), in_force AS (
    SELECT *, CASE WHEN json_valid(arguments) THEN arguments ELSE '{}' END::JSON AS document
    FROM rule_history WHERE status IN ('approved', 'deprecated')
    QUALIFY row_number() OVER (PARTITION BY env, rule_set, rule_name ORDER BY changed_at DESC, change_id DESC) = 1
        AND status = 'approved'
), rules AS (
    SELECT env, rule_set, rule_name, rule_version,
           [coalesce(criticality, 'error'), check_function, arguments, row_filter] AS definition,
           coalesce(criticality = 'warn' AND list_has_all(json_keys(json_merge_patch('{}', document)), required), false)
               AS harmless
    FROM in_force LEFT JOIN functions USING (check_function)
)
SELECT rule_set, rule_name,
       CASE WHEN test.env IS NULL THEN 'add' WHEN dev.env IS NULL THEN 'remove'
            WHEN dev.definition IS DISTINCT FROM test.definition THEN 'update' ELSE 'same' END AS action,
       action IN ('add', 'update') AND NOT dev.harmless AS blocked,
       dev.rule_version AS dev_version, test.rule_version AS test_version,
       CASE WHEN blocked OR action = 'same' THEN test_version ELSE dev_version END AS final_version
FROM (FROM rules WHERE env = 'dev') dev FULL JOIN (FROM rules WHERE env = 'test') test USING (rule_set, rule_name)
