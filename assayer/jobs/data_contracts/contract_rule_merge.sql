WITH stored AS (
    SELECT * FROM rule_history WHERE env = 'prod' AND status IN ('approved', 'deprecated')
    QUALIFY row_number() OVER (PARTITION BY rule_set, rule_name ORDER BY changed_at DESC, change_id DESC) = 1
        AND status = 'approved'
), generated AS (
    SELECT 'user_accounts' AS rule_set, * FROM (VALUES
        ('user_id_required', 'is_not_null'), ('user_id_unique', 'is_unique'), ('email_required', 'is_not_null'),
        ('email_pattern', 'regex_match'), ('age_range', 'is_in_range'), ('country_required', 'is_not_null')
    ) AS rules(rule_name, new_function)
)
SELECT rule_set, rule_name, coalesce(new_function, check_function) AS check_function,
       CASE WHEN new_function IS NULL THEN coalesce(criticality, 'error') ELSE 'error' END AS criticality,
       CASE WHEN new_function IS NULL THEN 'kept' WHEN change_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM stored FULL JOIN generated USING (rule_set, rule_name)
