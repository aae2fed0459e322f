WITH readings AS (
    SELECT sensor_type, CASE WHEN isfinite(reading_value) THEN reading_value END AS x FROM sensor_readings
), centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY sensor_type) AS d, count(x) OVER (PARTITION BY sensor_type, x) AS copies
    FROM readings
), statistics AS (
    SELECT sensor_type, count(*) AS group_rows,
           unnest(['variance', 'median', 'mode', 'skewness', 'kurtosis']) AS statistic,
           unnest([400, 80, 80, 2, 10]) AS upper_limit,
           unnest([var_samp(x), median(x), first(x ORDER BY copies DESC, x),
                   CASE WHEN min(x) < max(x) THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END,
                   CASE WHEN min(x) < max(x) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END]) AS actual
    FROM centred GROUP BY sensor_type
)
SELECT sensor_type, statistic, actual, coalesce(actual > upper_limit, false) AS failed,
       CASE WHEN actual > upper_limit THEN group_rows ELSE 0 END AS flagged_rows
FROM statistics
