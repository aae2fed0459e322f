-- The row without a record_id counts for nothing, but keeps every constraint in the result of an empty table.
WITH accounts AS (
    FROM user_accounts UNION ALL BY NAME SELECT NULL AS record_id
), verdicts AS (
    SELECT record_id,
        unnest(['user_id', 'user_id', 'full_name', 'full_name', 'email', 'email',
                'age', 'country_code', 'created_on', 'last_login']) AS field,
        unnest(['required', 'unique', 'required', 'length', 'required', 'pattern',
                'range', 'length', 'format', 'format']) AS constraint_kind,
        unnest([
            user_id IS NULL, copies > 1, full_name IS NULL, length(full_name) NOT BETWEEN 2 AND 60, email IS NULL,
            NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'),
            age NOT BETWEEN 18 AND 120, length(country_code) <> 3,
            created_on < '0001' OR strftime(try_strptime(created_on, '%Y-%m-%d'), '%Y-%m-%d')
                IS DISTINCT FROM created_on,
            last_login < '0001'
                OR strftime(try_strptime(last_login, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                    IS DISTINCT FROM last_login
        ]) AS failed
    FROM (SELECT *, count(user_id) OVER (PARTITION BY user_id) AS copies FROM accounts)
)
SELECT field, constraint_kind, count(record_id) FILTER (failed) AS failed_rows,
       (SELECT count(DISTINCT record_id) FROM verdicts WHERE failed) AS bad_records
FROM verdicts GROUP BY field, constraint_kind
