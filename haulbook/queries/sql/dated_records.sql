-- uses: trips_with_day, receipts_with_day
SELECT vehicle_id, on_day, true AS is_trip, distance_km AS km, 0 AS liters FROM trips_with_day WHERE on_day IS NOT NULL
UNION ALL
SELECT vehicle_id, on_day, false, 0, quantity FROM receipts_with_day WHERE on_day IS NOT NULL
