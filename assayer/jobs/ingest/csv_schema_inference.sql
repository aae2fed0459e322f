WITH headers AS (
    SELECT file_name, string_split(arg_min(line_text, line_id), ',') AS names
    FROM landed_csv WHERE line_no = 1 GROUP BY file_name
), fields AS (
    SELECT file_name, len(names) AS width, generate_subscripts(names, 1) AS field_no, unnest(names) AS name FROM headers
), lines AS (
    SELECT file_name, line_id, string_split(line_text, ',') AS f FROM landed_csv WHERE line_no > 1
), cells AS (
    SELECT fields.file_name, field_no, name, line_id, nullif(f[field_no], '') AS value
    FROM fields LEFT JOIN lines ON fields.file_name = lines.file_name AND len(f) = width
)
SELECT file_name, field_no::INT AS field_no, nullif(name, '') AS column_name,
       CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}(\.[0-9]+)?|NaN')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count, count(line_id) - count(value) AS null_count
FROM cells GROUP BY file_name, field_no, name
