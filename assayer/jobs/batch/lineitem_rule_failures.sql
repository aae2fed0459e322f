SELECT 'discount_range' AS rule_name, 'error' AS criticality, count(*) AS failed_rows
FROM lineitem WHERE l_discount NOT BETWEEN 0 AND 0.08 HAVING count(*) > 0
UNION ALL
SELECT 'quantity_high', 'warn', count(*) FILTER (l_quantity > 45) AS failed_rows FROM lineitem HAVING failed_rows > 0
