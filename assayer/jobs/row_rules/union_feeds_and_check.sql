SELECT *, CASE WHEN order_id IS NULL THEN 'order_id_is_null' END AS errors,
    nullif(concat_ws(',',
        CASE WHEN total_amount < 0 THEN 'total_amount_negative' END,
        CASE WHEN order_status NOT IN ('pending', 'confirmed', 'shipped', 'cancelled') THEN 'status_not_in_list' END
    ), '') AS warnings
FROM (
    SELECT 'shop' AS origin, record_id, order_id, user_id, total_amount, order_status FROM user_orders
    UNION ALL
    SELECT 'migrated', NULL, order_id_ref, user_id_ref, total_amount, order_status FROM migrated_orders
)
