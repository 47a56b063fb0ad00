-- uses: trips_with_day, trip_entries, receipts_with_day, odometer_gaps, provinces
SELECT vehicle_id, quarter, sum(km) AS total_km, sum(liters) AS total_liters,
       CASE WHEN total_liters > 0 THEN total_km * 0.621371 / (total_liters * 0.264172) END AS mpg,
       coalesce(mpg NOT BETWEEN 5 AND 10, false) AS anomaly_unreasonable_mpg,
       total_km > 0 AND NOT total_liters > 0 AS anomaly_missing_fuel,
       total_liters > 0 AND NOT total_km > 0 AS anomaly_logical_mismatch,
       bool_or(is_unknown) AS anomaly_unknown_jurisdiction,
       bool_or(has_gap) AS anomaly_gap_miles,
       anomaly_unreasonable_mpg OR anomaly_missing_fuel OR anomaly_logical_mismatch
           OR anomaly_unknown_jurisdiction OR anomaly_gap_miles AS has_any_anomaly
FROM (
    SELECT vehicle_id, quarter, distance_km AS km, 0 AS liters,
           trip_id IN (SELECT trip_id FROM trip_entries WHERE jurisdiction NOT IN (FROM provinces)) AS is_unknown,
           trip_id IN (SELECT trip_id FROM odometer_gaps WHERE kind <> 'unread') AS has_gap
    FROM trips_with_day
    UNION ALL
    SELECT vehicle_id, quarter, 0, quantity, coalesce(jurisdiction, '') NOT IN (FROM provinces), false
    FROM receipts_with_day
)
GROUP BY vehicle_id, quarter
