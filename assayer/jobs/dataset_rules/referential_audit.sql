WITH links(child_column, parent_table) AS (
    VALUES ('l_orderkey', 'orders'), ('l_partkey', 'part'), ('l_suppkey', 'supplier'), ('o_custkey', 'customer'),
           ('c_nationkey', 'nation'), ('s_nationkey', 'nation'), ('n_regionkey', 'region')
), children(child_column, key) AS (
    SELECT 'l_orderkey', l_orderkey FROM lineitem UNION ALL SELECT 'l_partkey', l_partkey FROM lineitem
    UNION ALL SELECT 'l_suppkey', l_suppkey FROM lineitem UNION ALL SELECT 'o_custkey', o_custkey FROM orders
    UNION ALL SELECT 'c_nationkey', c_nationkey FROM customer UNION ALL SELECT 's_nationkey', s_nationkey FROM supplier
    UNION ALL SELECT 'n_regionkey', n_regionkey FROM nation
), parent_keys(parent_table, key) AS (
    SELECT 'orders', o_orderkey FROM orders UNION ALL SELECT 'part', p_partkey FROM part
    UNION ALL SELECT 'supplier', s_suppkey FROM supplier UNION ALL SELECT 'customer', c_custkey FROM customer
    UNION ALL SELECT 'nation', n_nationkey FROM nation UNION ALL SELECT 'region', r_regionkey FROM region
), parents AS (
    SELECT child_column, key FROM links JOIN parent_keys USING (parent_table)
), orphans AS (
    SELECT * FROM children ANTI JOIN parents USING (child_column, key)
), unused AS (
    SELECT * FROM parents ANTI JOIN children USING (child_column, key)
)
SELECT child_column, parent_table,
       (SELECT count(*) FROM children c WHERE c.child_column = l.child_column) AS child_rows,
       (SELECT count(*) - count(key) FROM children c WHERE c.child_column = l.child_column) AS null_keys,
       (SELECT count(key) FROM orphans o WHERE o.child_column = l.child_column) AS orphan_rows,
       (SELECT count(DISTINCT key) FROM orphans o WHERE o.child_column = l.child_column) AS orphan_keys,
       (SELECT count(*) FROM unused u WHERE u.child_column = l.child_column) AS unused_parents
FROM links l
