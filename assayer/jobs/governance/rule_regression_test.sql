WITH clean AS (
    SELECT bill_id, total_bill, tip, bill_day FROM dining_bills
    WHERE total_bill BETWEEN 1 AND 100 AND tip >= 0 AND coalesce(bill_day IN ('Sun', 'Sat', 'Thur', 'Fri'), true)
    -- This row counts for nothing, but keeps every fault in the result when no bill is clean.
    UNION ALL BY NAME SELECT NULL AS bill_id
), copies(fault, bill_id, total_bill, tip, bill_day) AS (
    SELECT 'none', * FROM clean
    UNION ALL SELECT 'null_bill', * REPLACE (NULL AS total_bill) FROM clean
    UNION ALL SELECT 'null_tip', * REPLACE (NULL AS tip) FROM clean
    UNION ALL SELECT 'high_bill', * REPLACE (total_bill + 100 AS total_bill) FROM clean
    UNION ALL SELECT 'negative_tip', * REPLACE (-1 AS tip) FROM clean
    UNION ALL SELECT 'bad_day', * REPLACE ('Xyz' AS bill_day) FROM clean
)
SELECT rule_set, fault, count(bill_id) AS tested_rows,
       count(bill_id) FILTER (total_bill IS NULL OR tip IS NULL OR total_bill NOT BETWEEN 1 AND highest_bill OR tip < 0
                              OR bill_day NOT IN ('Sun', 'Sat', 'Thur', 'Fri')) AS caught_rows,
       caught_rows = CASE fault WHEN 'none' THEN 0 ELSE tested_rows END AS passed
FROM (SELECT *, unnest(['current', 'candidate']) AS rule_set, unnest([100, 150]) AS highest_bill FROM copies)
GROUP BY rule_set, fault
