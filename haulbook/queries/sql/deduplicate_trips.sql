SELECT trip_id, vehicle_id, source_key, distance_km,
       count(*) OVER (same_trip ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS copies,
       coalesce(sum(distance_km) OVER (same_trip ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS removed_km
FROM trip_records
WINDOW same_trip AS (
    PARTITION BY vehicle_id, raw_date, start_odometer, end_odometer,
                 CASE WHEN start_odometer <= 0 OR end_odometer <= 0 THEN trip_id END
    ORDER BY processed_at DESC, trip_id DESC
)
QUALIFY row_number() OVER same_trip = 1
