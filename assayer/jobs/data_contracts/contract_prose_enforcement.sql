WITH verdicts AS (
    SELECT record_id,
        unnest(['order_id_required', 'order_id_unique', 'total_amount_minimum', 'large_order_policy',
                'discount_policy']) AS rule_name,
        unnest(['order_id', 'order_id', 'total_amount', NULL, NULL]) AS field,
        unnest([
            order_id IS NULL, copies > 1, total_amount <= 0,
            total_amount > 10000 AND order_status NOT IN ('confirmed', 'shipped'), discount_percentage > 75
        ]) AS failed
    FROM (SELECT *, count(order_id) OVER (PARTITION BY order_id) AS copies FROM user_orders)
)
SELECT record_id, rule_name, if(field IS NULL, 'text_llm', 'predefined') AS rule_type, field,
    'urn:contract:shop:orders' AS contract_id, '2.0.0' AS contract_version, 'orders' AS schema_name,
    'error' AS criticality
FROM verdicts WHERE failed
