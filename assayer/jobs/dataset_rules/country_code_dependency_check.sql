SELECT *, code_count > 1 AS failed
FROM (SELECT record_id, country, count(DISTINCT country_code) OVER (PARTITION BY country) AS code_count
    FROM user_accounts)
