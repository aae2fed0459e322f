WITH checked AS (
    SELECT record_id,
        nullif(concat_ws(',',
            CASE WHEN user_id IS NULL THEN 'user_id_missing' END,
            CASE WHEN age IS NULL THEN 'age_missing' END,
            CASE WHEN coalesce(country, '') = '' THEN 'country_missing' END,
            CASE WHEN count(user_id) OVER (PARTITION BY user_id) > 1 THEN 'user_id_not_unique' END), '') AS errors,
        CASE WHEN country NOT IN ('Germany', 'France') THEN 'country_not_in_list'
             WHEN country IS NOT NULL AND age NOT BETWEEN 18 AND 120 THEN 'age_not_in_range' END AS warnings
    FROM user_accounts
)
SELECT *, errors IS NULL AS in_valid, errors IS NOT NULL OR warnings IS NOT NULL AS in_invalid FROM checked
