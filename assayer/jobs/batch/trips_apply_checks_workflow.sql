WITH checked AS (
    SELECT trip_id,
        nullif(concat_ws(',',
            CASE WHEN tip_amount > 0 AND trip_distance < 1 THEN 'trip_distance_too_short' END,
            CASE WHEN pickup_datetime > dropoff_datetime THEN 'pickup_datetime_greater_than_dropoff_datetime' END
        ), '') AS errors,
        nullif(concat_ws(',',
            CASE WHEN paid AND pickup_datetime IS NULL THEN 'pickup_datetime_is_null' END,
            CASE WHEN paid AND dropoff_datetime IS NULL THEN 'dropoff_datetime_is_null' END,
            CASE WHEN paid AND passenger_count IS NULL THEN 'passenger_count_is_null' END,
            CASE WHEN paid AND trip_distance IS NULL THEN 'trip_distance_is_null' END,
            CASE WHEN paid AND pickup_longitude IS NULL THEN 'pickup_longitude_is_null' END,
            CASE WHEN paid AND pickup_latitude IS NULL THEN 'pickup_latitude_is_null' END,
            CASE WHEN paid AND dropoff_longitude IS NULL THEN 'dropoff_longitude_is_null' END,
            CASE WHEN paid AND dropoff_latitude IS NULL THEN 'dropoff_latitude_is_null' END,
            CASE WHEN pickup_datetime > TIMESTAMP '2025-05-01 00:00:00' THEN 'pickup_datetime_not_in_future' END
        ), '') AS warnings
    FROM (SELECT *, total_amount > 0 AS paid FROM taxi_trips WHERE vendor_id IN (1, 2))
)
SELECT *, errors IS NULL AS in_output, errors IS NOT NULL OR warnings IS NOT NULL AS in_quarantine FROM checked
