WITH changes AS (
    SELECT * FROM rule_history WHERE changed_at <= TIMESTAMP '2025-04-15 00:00:00'
), latest AS (
    SELECT DISTINCT ON (env, rule_set, rule_name) * FROM changes ORDER BY changed_at DESC, change_id DESC
), decision AS (
    SELECT DISTINCT ON (env, rule_set, rule_name) * FROM changes WHERE status IN ('approved', 'deprecated')
    ORDER BY changed_at DESC, change_id DESC
)
SELECT env, rule_set, rule_name,
       CASE decision.status WHEN 'approved' THEN 'active'
           WHEN 'deprecated' THEN 'deprecated' ELSE 'unapproved' END AS state,
       decision.rule_version, decision.changed_at AS decided_at,
       CASE WHEN latest.status = 'proposed' THEN latest.rule_version END AS pending_version
FROM latest LEFT JOIN decision USING (env, rule_set, rule_name)
