SELECT vehicle_id, source_key, count(*) AS checked_trips, count(*) FILTER (mismatched) AS mismatched_trips,
       sum(distance_km) AS stated_km, sum(end_odometer - start_odometer) AS odometer_km,
       first(trip_id ORDER BY row_no, trip_id) FILTER (mismatched) AS first_trip_id
FROM (SELECT *, abs(distance_km - (end_odometer - start_odometer)) > 1 AS mismatched FROM trip_records)
WHERE start_odometer > 0 AND end_odometer > 0
GROUP BY ALL
HAVING mismatched_trips > 0
