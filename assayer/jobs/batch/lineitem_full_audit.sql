SELECT l_orderkey, l_linenumber, l_partkey,
    nullif(concat_ws(',',
        CASE WHEN l_discount NOT BETWEEN 0 AND 0.08 THEN 'discount_range' END,
        CASE WHEN count(l_linenumber) OVER (PARTITION BY l_orderkey, l_linenumber) > 1 THEN 'line_not_unique' END,
        CASE WHEN o_orderkey IS NULL THEN 'unknown_order' END,
        CASE WHEN l_partkey IS NOT NULL AND p_partkey IS NULL THEN 'unknown_part' END,
        CASE WHEN l_suppkey IS NOT NULL AND s_suppkey IS NULL THEN 'unknown_supplier' END), '') AS errors,
    nullif(concat_ws(',',
        CASE WHEN l_quantity > 45 THEN 'quantity_high' END,
        CASE WHEN l_shipdate < o_orderdate THEN 'shipped_before_order' END,
        CASE WHEN count(*) OVER (PARTITION BY l_orderkey) > 7 THEN 'large_order' END), '') AS warnings
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN part ON l_partkey = p_partkey
LEFT JOIN supplier ON l_suppkey = s_suppkey
