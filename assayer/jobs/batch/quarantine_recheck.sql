WITH judged AS (
    SELECT trip_id, passenger_count IS NULL AS warned,
           coalesce(tip_amount > 0 AND trip_distance < 1 OR pickup_datetime > dropoff_datetime, false) AS failed_before,
           coalesce(tip_amount > 0 AND trip_distance < 0.5 OR pickup_datetime > dropoff_datetime, false) AS fails_now
    FROM taxi_trips
)
SELECT trip_id, (NOT fails_now)::BIGINT AS silver_rows, (fails_now OR warned)::BIGINT AS quarantine_rows,
       failed_before AND NOT fails_now AS released
FROM judged
