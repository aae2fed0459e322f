WITH accounts AS (
    SELECT record_id, CASE WHEN user_id IS NULL THEN 'user_id_is_null' END AS errors,
           CASE WHEN NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
                THEN 'email_bad_format' END AS warnings
    FROM user_accounts
)
SELECT 'user_accounts_quarantine' AS target_table, * FROM accounts WHERE errors IS NOT NULL OR warnings IS NOT NULL
UNION ALL
SELECT 'user_accounts_checked', record_id, NULL, NULL FROM accounts WHERE errors IS NULL
UNION ALL
SELECT 'user_orders_checked', record_id, CASE WHEN order_id IS NULL THEN 'order_id_is_null' END,
       CASE WHEN total_amount < 0 THEN 'total_amount_negative' END
FROM user_orders
