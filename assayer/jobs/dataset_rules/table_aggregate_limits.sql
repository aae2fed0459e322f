WITH bills AS (
    SELECT bill_id, party_size, meal_time, CASE WHEN isfinite(total_bill) THEN total_bill END AS total_bill,
           CASE WHEN isfinite(tip) THEN tip END AS tip
    FROM dining_bills
), rules(rule_name, actual, beyond, scope_rows) AS (
    SELECT 'bill_count_max', count(total_bill)::DOUBLE, count(total_bill) > 10, count(*) FROM bills
    UNION ALL SELECT 'party_avg_min', avg(party_size), avg(party_size) < 1.2, count(*) FROM bills
    UNION ALL SELECT 'tip_min', min(tip), min(tip) < 0, count(*) FROM bills
    UNION ALL SELECT 'lunch_bill_max', max(total_bill), max(total_bill) > 100, count(*) FROM bills
        WHERE meal_time = 'Lunch'
    UNION ALL SELECT 'takings_min', sum(total_bill), sum(total_bill) < 0, count(*) FROM bills
    UNION ALL SELECT 'breakfast_not_empty', count(bill_id), count(bill_id) < 1, count(*) FROM bills
              WHERE meal_time = 'Breakfast'
)
SELECT rule_name, actual, coalesce(beyond, false) AS failed, CASE WHEN beyond THEN scope_rows ELSE 0 END AS flagged_rows
FROM rules
