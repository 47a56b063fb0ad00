SELECT trip_id, vehicle_id, previous_trip_id, start_odometer - previous_end AS gap_km,
       CASE WHEN start_odometer = 0 OR previous_end = 0 THEN 'unread'
            WHEN gap_km > 0 THEN 'forward' ELSE 'backward' END AS kind
FROM (
    SELECT *, lag(trip_id) OVER log_order AS previous_trip_id, lag(end_odometer) OVER log_order AS previous_end
    FROM trip_records
    WINDOW log_order AS (PARTITION BY vehicle_id ORDER BY raw_date NULLS FIRST, start_odometer, trip_id)
)
WHERE abs(start_odometer - previous_end) > 1
