WITH users AS (
    SELECT sex, smoker, row_number() OVER (ORDER BY sex NULLS FIRST, smoker NULLS FIRST) AS user_id,
           lower(sex) || '.' || lower(smoker) || '@example.com' AS email
    FROM (SELECT DISTINCT sex, smoker FROM dining_bills)
)
SELECT row_number() OVER (ORDER BY bill_id) AS order_id, bill_id, user_id, email,
       total_bill AS total_amount, '2025-05-01' AS order_on
FROM dining_bills LEFT JOIN users USING (sex, smoker)
