SELECT record_id, user_id,
       user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_accounts a WHERE a.user_id = o.user_id) AS failed
FROM user_orders o
