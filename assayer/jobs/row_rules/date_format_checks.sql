-- A text is valid if writing its parsed value gives the same text again.
SELECT record_id, created_on, last_login,
    CASE WHEN created_on < '0001' OR strftime(try_strptime(created_on, '%Y-%m-%d'), '%Y-%m-%d')
        IS DISTINCT FROM created_on
         THEN 'created_on_invalid' END AS errors,
    CASE WHEN last_login < '0001'
           OR strftime(try_strptime(last_login, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM last_login
         THEN 'last_login_invalid' END AS warnings
FROM user_accounts
