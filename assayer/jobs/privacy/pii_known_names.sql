WITH entries AS (
    SELECT DISTINCT entity_type, lower(array_to_string(words, ' ')) AS entity_text
    FROM (
        SELECT 'PERSON' AS entity_type, regexp_extract_all(full_name, '\p{L}+') AS words FROM user_accounts
        UNION ALL SELECT 'LOCATION', regexp_extract_all(city, '\p{L}+') FROM user_accounts
    )
    WHERE len(words) = 2 OR entity_type = 'LOCATION' AND len(words) = 1
), words AS (
    SELECT maintenance_id, lower(unnest(words)) AS word, lower(unnest(words[2:])) AS next_word
    FROM (SELECT maintenance_id, regexp_extract_all(technician_note, '\p{L}+') AS words FROM maintenance_records)
), phrases AS (
    SELECT maintenance_id, unnest([word, word || ' ' || next_word]) AS entity_text FROM words
)
SELECT maintenance_id, entity_type, entity_text, count(*)::INT AS mentions
FROM phrases JOIN entries USING (entity_text) GROUP BY ALL
