SELECT 'user_accounts_checked' AS table_name, 'user_accounts' AS source_table, count(user_id) AS row_count
FROM user_accounts
UNION ALL
SELECT 'user_accounts_quarantine', 'user_accounts', count(*) FROM user_accounts
WHERE user_id IS NULL OR NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
UNION ALL
SELECT 'user_orders_checked', 'user_orders', count(order_id) FROM user_orders
UNION ALL
SELECT 'user_orders_quarantine', 'user_orders', count(*) FROM user_orders WHERE order_id IS NULL OR total_amount < 0
