WITH lines AS (
    SELECT line_id, string_split(line_text, ',') AS f
    FROM landed_csv WHERE feed = 'bills' AND line_no > 1 AND line_text <> ''
), judged AS (
    SELECT line_id, f, CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN regexp_full_match(f[1], '(-?[0-9]{1,18}(\.[0-9]+)?|NaN)?')
         AND regexp_full_match(f[2], '(-?[0-9]{1,18}(\.[0-9]+)?|NaN)?')
         AND (f[7] = '' OR regexp_full_match(f[7], '-?[0-9]{1,18}') AND try_cast(f[7] AS INT) IS NOT NULL) THEN 'loaded'
        ELSE 'bad_value' END AS status
    FROM lines
), kept AS (
    SELECT line_id, status, CASE WHEN status = 'loaded' THEN f END AS f FROM judged
)
SELECT line_id, status, try_cast(f[1] AS DOUBLE) AS total_bill, try_cast(f[2] AS DOUBLE) AS tip,
       nullif(f[3], '') AS sex, nullif(f[4], '') AS smoker, nullif(f[5], '') AS bill_day,
       nullif(f[6], '') AS meal_time, try_cast(f[7] AS INT) AS party_size
FROM kept
