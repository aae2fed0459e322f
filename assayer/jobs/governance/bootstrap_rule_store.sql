SELECT rule_set, rule_name, rule_version, coalesce(criticality, 'error') AS criticality, check_function, arguments,
       row_filter
FROM rule_history
WHERE env = CASE rule_set WHEN 'taxi_trips' THEN 'test' ELSE 'prod' END AND status IN ('approved', 'deprecated')
QUALIFY row_number() OVER (PARTITION BY rule_set, rule_name ORDER BY changed_at DESC, change_id DESC) = 1
    AND status = 'approved'
