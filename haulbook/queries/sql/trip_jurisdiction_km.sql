-- uses: trip_entries, provinces
SELECT trip_id, vehicle_id, raw_date, jurisdiction, split_percentage, km AS jurisdiction_km,
       jurisdiction NOT IN (FROM provinces) AS anomaly_unknown_jurisdiction
FROM trip_entries
