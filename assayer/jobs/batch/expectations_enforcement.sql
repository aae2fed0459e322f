WITH counts AS (
    SELECT count(*) AS trips,
           count(*) FILTER (pickup_datetime IS NOT NULL AND coalesce(vendor_id IN (1, 2), true)) AS written_rows,
           unnest(['trip_id_present', 'pickup_present', 'vendor_known', 'riders_in_range', 'amount_not_negative'])
               AS expectation,
           unnest(['fail', 'drop', 'drop', 'keep', 'keep']) AS action,
           unnest([count(*) FILTER (trip_id IS NULL), count(*) FILTER (pickup_datetime IS NULL),
                   count(*) FILTER (vendor_id NOT IN (1, 2)), count(*) FILTER (passenger_count NOT BETWEEN 1 AND 6),
                   count(*) FILTER (total_amount < 0)]) AS violated_rows
    FROM taxi_trips
)
SELECT expectation, action, trips - violated_rows AS passed_rows, violated_rows, written_rows FROM counts
