-- uses: trips_with_day
SELECT trip_id, vehicle_id, lag(trip_id) OVER log_order AS previous_trip_id,
       lag(destination_jurisdiction) OVER log_order AS from_jurisdiction, origin_jurisdiction AS to_jurisdiction,
       (on_day - lag(on_day) OVER log_order)::INTEGER AS days_between
FROM trips_with_day
WHERE on_day IS NOT NULL
WINDOW log_order AS (PARTITION BY vehicle_id ORDER BY on_day, start_odometer, trip_id)
QUALIFY from_jurisdiction <> to_jurisdiction AND 'Unknown' NOT IN (from_jurisdiction, to_jurisdiction)
