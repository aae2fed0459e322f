WITH functions(check_function, required) AS (
    VALUES ('is_not_null', ['column']), ('is_not_null_and_not_empty', ['column']),
        ('is_in_list', ['column', 'allowed']),
           ('is_in_range', ['column', 'min_limit', 'max_limit']), ('is_not_less_than', ['column', 'limit']),
           ('is_not_greater_than', ['column', 'limit']), ('regex_match', ['column', 'regex']),
           ('sql_expression', ['expression']), ('is_unique', ['columns'])
), parsed AS (
    SELECT *, CASE WHEN json_valid(arguments) THEN arguments ELSE 'null' END::JSON AS document FROM rule_history
)
SELECT change_id, env, rule_set, rule_name,
       CASE WHEN criticality NOT IN ('error', 'warn') THEN 'bad_criticality'
            WHEN required IS NULL THEN 'unknown_function'
            WHEN json_type(document) <> 'OBJECT' THEN 'bad_arguments'
            -- Patching an empty object drops the members that are JSON null.
            WHEN NOT list_has_all(json_keys(json_merge_patch('{}', document)), required) THEN 'missing_argument'
       END AS problem
FROM parsed LEFT JOIN functions USING (check_function) WHERE problem IS NOT NULL
