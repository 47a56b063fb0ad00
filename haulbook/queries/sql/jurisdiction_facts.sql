-- uses: trip_entries, receipts_with_day
SELECT vehicle_id, on_day, quarter, jurisdiction, processed_at, true AS is_trip, coalesce(km, 0) AS km, 0 AS liters
FROM trip_entries
UNION ALL
SELECT vehicle_id, on_day, quarter, coalesce(jurisdiction, 'Unknown'), processed_at, false, 0, quantity
FROM receipts_with_day
