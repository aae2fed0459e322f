SELECT record_id,
    nullif(concat_ws(',',
        CASE WHEN age NOT BETWEEN 18 AND 120 THEN 'age_range' END,
        CASE WHEN length(country_code) <> 3 THEN 'country_code_length' END,
        CASE WHEN created_on < '0001'
            OR strftime(try_strptime(created_on, '%Y-%m-%d'), '%Y-%m-%d') IS DISTINCT FROM created_on
            THEN 'created_on_format' END,
        CASE WHEN NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
            THEN 'email_pattern' END,
        CASE WHEN email IS NULL THEN 'email_required' END,
        CASE WHEN length(full_name) NOT BETWEEN 2 AND 60 THEN 'full_name_length' END,
        CASE WHEN full_name IS NULL THEN 'full_name_required' END,
        CASE WHEN last_login IS NOT NULL AND login_time IS NULL THEN 'last_login_format' END,
        CASE WHEN login_time > '2025-04-30 00:00:00' THEN 'last_login_not_in_future' END,
        CASE WHEN user_id IS NULL THEN 'user_id_required' END
    ), '') AS violated,
    violated IS NULL AS written
FROM (
    SELECT *, CASE WHEN last_login >= '0001'
        AND strftime(try_strptime(last_login, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = last_login
        THEN last_login END AS login_time
    FROM user_accounts
)
