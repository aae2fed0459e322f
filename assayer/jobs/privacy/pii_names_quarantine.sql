WITH accounts AS (
    SELECT regexp_extract_all(full_name, '\pL+') AS name_words, regexp_extract_all(city, '\pL+') AS town_words
    FROM user_accounts
), names AS (
    SELECT DISTINCT ' ' || lower(array_to_string(name_words, ' ')) || ' ' AS entry FROM accounts
    WHERE len(name_words) >= 2
), towns AS (
    SELECT DISTINCT ' ' || lower(array_to_string(town_words, ' ')) || ' ' AS entry FROM accounts
    WHERE len(town_words) >= 1
), notes AS (
    SELECT maintenance_id,
        ' ' || lower(array_to_string(regexp_extract_all(technician_note, '\pL+'), ' ')) || ' ' AS words
    FROM maintenance_records
), checked AS (
    SELECT maintenance_id,
        CASE WHEN EXISTS (FROM names WHERE contains(words, entry)) THEN 'names_account_holder' END AS errors,
        CASE WHEN EXISTS (FROM towns WHERE contains(words, entry)) THEN 'names_home_town' END AS warnings
    FROM notes
)
SELECT *, errors IS NULL AS in_output, errors IS NOT NULL OR warnings IS NOT NULL AS in_quarantine FROM checked
