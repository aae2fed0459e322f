SELECT change_id, env, rule_set, rule_name, rule_version, changed_at AS valid_from,
       lead(changed_at) OVER decisions AS valid_to,
       CASE lead(status) OVER decisions WHEN 'approved' THEN 'superseded'
           WHEN 'deprecated' THEN 'deprecated' END AS ended_by
FROM rule_history WHERE status IN ('approved', 'deprecated')
WINDOW decisions AS (PARTITION BY env, rule_set, rule_name ORDER BY changed_at, change_id)
QUALIFY status = 'approved'
