WITH numbers AS (
    SELECT unnest(['o_orderkey', 'o_custkey', 'o_totalprice']) AS column_name,
           unnest([o_orderkey, o_custkey, o_totalprice]) AS value
    FROM orders
), texts AS (
    SELECT unnest(['o_orderstatus', 'o_orderpriority']) AS column_name, unnest([o_orderstatus,
        o_orderpriority]) AS value
    FROM orders
), candidates AS (
    SELECT column_name, 'in_range' AS rule_kind, min(value) AS min_limit, max(value) AS max_limit
    FROM numbers WHERE isfinite(value) GROUP BY column_name
    UNION ALL BY NAME
    SELECT 'o_orderdate' AS column_name, 'in_range' AS rule_kind, min(o_orderdate) AS min_time,
        max(o_orderdate) AS max_time
    FROM orders HAVING count(o_orderdate) > 0
    UNION ALL BY NAME
    SELECT column_name, 'in_list' AS rule_kind, string_agg(DISTINCT value, '|' ORDER BY value) AS allowed
    FROM texts GROUP BY column_name HAVING count(DISTINCT value) BETWEEN 1 AND 10
    UNION ALL BY NAME
    SELECT column_name, 'not_null' AS rule_kind FROM numbers GROUP BY column_name
        HAVING 100 * count(value) >= 99 * count(*)
    UNION ALL BY NAME
    SELECT 'o_orderdate' AS column_name, 'not_null' AS rule_kind
    FROM orders HAVING count(*) > 0 AND 100 * count(o_orderdate) >= 99 * count(*)
    UNION ALL BY NAME
    SELECT column_name, 'not_empty' AS rule_kind
    FROM texts GROUP BY column_name HAVING 100 * count(nullif(value, '')) >= 99 * count(*)
)
SELECT *, 'error' AS criticality, 'proposed' AS status FROM candidates
