WITH checked AS (
    SELECT bill_id, total_bill, tip,
        nullif(concat_ws(',',
            CASE WHEN tip > 0 AND total_bill < 1 THEN 'total_bill_too_low' END,
            CASE WHEN total_bill < tip THEN 'total_bill_ge_tip' END), '') AS errors,
        CASE WHEN total_bill > 0 THEN nullif(concat_ws(',',
            CASE WHEN tip IS NULL THEN 'tip_is_null' END,
            CASE WHEN meal_time IS NULL THEN 'meal_time_is_null' END,
            CASE WHEN party_size IS NULL THEN 'party_size_is_null' END), '') END AS warnings
    FROM dining_bills WHERE bill_day IN ('Sun', 'Sat')
)
SELECT 'silver' AS target, bill_id, total_bill, tip, NULL AS errors, NULL AS warnings FROM checked WHERE errors IS NULL
UNION ALL
SELECT 'quarantine', * FROM checked WHERE errors IS NOT NULL OR warnings IS NOT NULL
