-- Each table gets a row of nulls, which counts for nothing but keeps the columns of an empty table in the result.
WITH cells(table_name, column_name, value) AS (
    SELECT 'user_accounts',
           unnest(['full_name', 'email', 'country', 'country_code', 'city', 'created_on', 'last_login']),
           unnest([full_name, email, country, country_code, city, created_on, last_login])
    FROM (FROM user_accounts UNION ALL BY NAME SELECT NULL AS email)
    UNION ALL
    SELECT 'maintenance_records',
           unnest(['maintenance_id', 'machine_id', 'maintenance_type', 'work_order_id', 'technician_note']),
           unnest([maintenance_id, machine_id, maintenance_type, work_order_id, technician_note])
    FROM (FROM maintenance_records UNION ALL BY NAME SELECT NULL AS machine_id)
    UNION ALL
    SELECT 'documents', unnest(['text', 'lang', 'source']), unnest([text, lang, source])
    FROM (FROM documents UNION ALL BY NAME SELECT NULL AS text)
    UNION ALL
    SELECT 'conversations', unnest(['role', 'text']), unnest([role, text])
    FROM (FROM conversations UNION ALL BY NAME SELECT NULL AS text)
), scanned AS (
    SELECT *, regexp_matches(value, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS has_email,
           regexp_matches(value, '(^|[^0-9])[0-9]{3}-[0-9]{4}([^0-9]|$)') AS has_phone
    FROM cells
)
SELECT table_name, column_name, count(value) AS value_rows, count(*) FILTER (has_email) AS email_rows,
       count(*) FILTER (has_phone) AS phone_rows, count(*) FILTER (has_email OR has_phone) AS pii_rows,
       pii_rows / nullif(value_rows, 0) AS pii_share
FROM scanned GROUP BY table_name, column_name
