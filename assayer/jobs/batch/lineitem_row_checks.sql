SELECT l_orderkey, l_linenumber,
    nullif(concat_ws(',',
        CASE WHEN l_partkey IS NULL THEN 'l_partkey_is_null' END,
        CASE WHEN l_suppkey IS NULL THEN 'l_suppkey_is_null' END,
        CASE WHEN l_shipdate IS NULL THEN 'l_shipdate_is_null' END,
        CASE WHEN l_discount NOT BETWEEN 0 AND 0.08 THEN 'discount_range' END,
        CASE WHEN l_extendedprice < 0 THEN 'price_negative' END,
        CASE WHEN l_returnflag NOT IN ('A', 'N', 'R') THEN 'return_flag_unknown' END), '') AS errors,
    nullif(concat_ws(',',
        CASE WHEN l_quantity > 45 THEN 'quantity_high' END,
        CASE WHEN length(l_linestatus) <> 1 THEN 'status_bad_length' END,
        CASE WHEN l_returnflag = 'R' AND l_linestatus = 'O' THEN 'returned_while_open' END,
        CASE WHEN l_quantity > 0 AND l_extendedprice / l_quantity > 50000 THEN 'unit_price_high' END), '') AS warnings
FROM lineitem
