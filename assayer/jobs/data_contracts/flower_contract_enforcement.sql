WITH records AS (
    SELECT line_id, try_cast(f[1] AS DOUBLE) AS sepal_length, try_cast(f[2] AS DOUBLE) AS sepal_width,
           try_cast(f[3] AS DOUBLE) AS petal_length, try_cast(f[4] AS DOUBLE) AS petal_width,
               nullif(f[5], '') AS species
    FROM (SELECT *, string_split(line_text, ',') AS f FROM landed_csv)
    WHERE feed = 'flowers' AND line_no > 1 AND regexp_full_match(line_text, '((-?[0-9]{1,18}(\.[0-9]+)?)?,){4}[^,]*')
)
SELECT line_id, species,
    nullif(concat_ws(',',
        CASE WHEN count(species) OVER () = 0 THEN 'iris_dataset_not_empty' END,
        CASE WHEN petal_length IS NULL THEN 'petal_length_required'
             WHEN petal_length NOT BETWEEN 1 AND 7 THEN 'petal_length_range' END,
        CASE WHEN petal_width IS NULL THEN 'petal_width_required'
             WHEN petal_width NOT BETWEEN 0.1 AND 3 THEN 'petal_width_range' END,
        CASE WHEN sepal_length IS NULL THEN 'sepal_length_required'
             WHEN sepal_length NOT BETWEEN 4 AND 8 THEN 'sepal_length_range' END,
        CASE WHEN sepal_width IS NULL THEN 'sepal_width_required'
             WHEN sepal_width NOT BETWEEN 2 AND 5 THEN 'sepal_width_range' END,
        CASE WHEN species IS NULL THEN 'species_required'
             WHEN species NOT IN ('setosa', 'versicolor', 'virginica') THEN 'species_pattern' END), '') AS errors,
    errors IS NULL AS is_good
FROM records
