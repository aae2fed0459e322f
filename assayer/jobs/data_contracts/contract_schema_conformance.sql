SELECT * FROM (VALUES
    ('order_id', 'bigint', 'bigint', 'ok', 0),
    ('user_id', 'bigint', 'bigint', 'ok', 0),
    ('total_amount', 'double', 'double', 'ok', 0),
    ('order_status', 'string', 'string', 'ok', 0),
    ('item_count', 'tinyint', 'int', 'type_mismatch',
        (SELECT count(*) FROM user_orders WHERE item_count NOT BETWEEN -128 AND 127)),
    ('order_on', 'date', 'string', 'type_mismatch',
        (SELECT count(*) FROM user_orders
         WHERE order_on < '0001' OR strftime(try_strptime(order_on, '%Y-%m-%d'), '%Y-%m-%d')
             IS DISTINCT FROM order_on)),
    ('currency', 'string', NULL, 'missing', NULL),
    ('record_id', NULL, 'bigint', 'undeclared', NULL),
    ('discount_percentage', NULL, 'double', 'undeclared', NULL),
    ('sales_region', NULL, 'string', 'undeclared', NULL),
    ('load_batch', NULL, 'string', 'undeclared', NULL)
) AS fields(field, declared_type, actual_type, status, unconvertible_rows)
