WITH issues(run_name, record_id, rule_name, criticality) AS (
    SELECT 'keys', record_id, 'order_id_is_null', 'error' FROM user_orders WHERE order_id IS NULL
    UNION ALL SELECT 'keys', record_id, 'user_id_is_null', 'warn' FROM user_orders WHERE user_id IS NULL
    UNION ALL SELECT 'amounts', record_id, 'total_amount_is_null', 'error' FROM user_orders WHERE total_amount IS NULL
    UNION ALL SELECT 'amounts', record_id, 'amount_negative', 'warn' FROM user_orders WHERE total_amount < 0
)
SELECT *, count(*) OVER (PARTITION BY run_name, criticality) AS run_failed_rows FROM issues
