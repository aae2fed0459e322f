WITH numbers(table_name, column_name, value) AS (
    SELECT 'user_accounts', unnest(['record_id', 'user_id', 'age']), unnest([record_id::DOUBLE, user_id, age])
    FROM user_accounts
    UNION ALL
    SELECT 'user_orders', unnest(['record_id', 'order_id', 'user_id', 'total_amount', 'item_count',
        'discount_percentage']),
           unnest([record_id, order_id, user_id, total_amount, item_count, discount_percentage])
    FROM user_orders
), texts(table_name, column_name, value) AS (
    SELECT 'user_accounts', unnest(['full_name', 'email', 'country', 'country_code', 'city', 'created_on',
        'last_login']),
           unnest([full_name, email, country, country_code, city, created_on, last_login])
    FROM user_accounts
    UNION ALL
    SELECT 'user_orders', unnest(['order_status', 'sales_region', 'order_on', 'load_batch']),
           unnest([order_status, sales_region, order_on, load_batch])
    FROM user_orders
)
SELECT table_name, column_name, 'present' AS rule_kind, count(*) - count(nullif(value, '')) AS failed_rows
FROM (SELECT table_name, column_name, value::TEXT AS value FROM numbers UNION ALL SELECT * FROM texts)
GROUP BY table_name, column_name HAVING 100 * failed_rows <= count(*)
UNION ALL
SELECT table_name, column_name, 'in_range', count(*) FILTER (NOT isfinite(value))
FROM numbers GROUP BY table_name, column_name HAVING bool_or(isfinite(value))
UNION ALL
SELECT table_name, column_name, 'in_list', 0
FROM texts GROUP BY table_name, column_name HAVING count(DISTINCT value) BETWEEN 1 AND 10
