-- uses: trip_entries, provinces
SELECT jurisdiction, count(*) FILTER (is_trip) AS trips, count(*) FILTER (NOT is_trip) AS receipts,
       count(DISTINCT vehicle_id) AS vehicles, coalesce(sum(km), 0) AS total_km, sum(liters) AS total_liters
FROM (
    SELECT jurisdiction, vehicle_id, true AS is_trip, km, 0 AS liters FROM trip_entries
    UNION ALL
    SELECT jurisdiction, vehicle_id, false, 0, quantity FROM fuel_receipts
)
WHERE jurisdiction IS NULL OR jurisdiction NOT IN (FROM provinces)
GROUP BY jurisdiction
