SELECT unnest(['order_id_required', 'total_amount_minimum', 'high_order_total',
               'large_order_confirmed', 'orders_not_empty', 'discount_policy']) AS rule_name,
       'urn:contract:shop:orders' AS contract_id, '1.0.0' AS contract_version,
       unnest(['predefined', 'predefined', 'explicit', 'explicit', 'explicit', 'text']) AS rule_type,
       unnest(['order_id', 'total_amount', 'total_amount', NULL, NULL, NULL]) AS field,
       unnest(['error', 'error', 'warn', 'error', 'error', 'error']) AS criticality,
       unnest([count(*) - count(order_id), count(*) FILTER (total_amount < 0), count(*) FILTER (total_amount > 10000),
               count(*) FILTER (total_amount > 10000 AND order_status NOT IN ('confirmed', 'shipped')),
               CASE WHEN count(order_id) = 0 THEN count(*) ELSE 0 END, NULL]) AS failed_rows
FROM user_orders
