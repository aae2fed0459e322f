SELECT bill_id, bill_day,
    nullif(concat_ws(',',
        CASE WHEN total_bill IS NULL THEN 'total_bill_missing' END,
        CASE WHEN tip IS NULL THEN 'tip_missing' END,
        CASE WHEN coalesce(bill_day, '') = '' THEN 'bill_day_missing' END), '') AS errors,
    nullif(concat_ws(',',
        CASE WHEN total_bill NOT BETWEEN 1 AND 100 THEN 'total_bill_not_in_range' END,
        CASE WHEN bill_day NOT IN ('Sun', 'Sat', 'Thur', 'Fri') THEN 'bill_day_not_in_list' END,
        CASE WHEN tip < 0 THEN 'tip_negative' END), '') AS warnings
FROM dining_bills
