-- uses: validate_fleet, odometer_gaps, trip_entries, provinces
SELECT vehicle_id, count(*) AS row_count,
       count(*) FILTER (anomaly_unreasonable_mpg) AS mpg_rows,
       count(*) FILTER (anomaly_missing_fuel) AS missing_fuel_rows,
       count(*) FILTER (anomaly_logical_mismatch) AS mismatch_rows,
       count(*) FILTER (coalesce(jurisdiction, '') NOT IN (FROM provinces)) AS unknown_rows,
       count(gap_vehicle) AS gap_rows,
       mpg_rows + missing_fuel_rows + mismatch_rows + unknown_rows + gap_rows > 0 AS vehicle_has_any_anomaly
FROM validate_fleet
LEFT JOIN (
    SELECT DISTINCT vehicle_id AS gap_vehicle, raw_date AS gap_date, jurisdiction AS gap_jurisdiction
    FROM trip_entries
    WHERE trip_id IN (SELECT trip_id FROM odometer_gaps WHERE kind <> 'unread')
) ON gap_vehicle = vehicle_id AND gap_date IS NOT DISTINCT FROM log_date AND gap_jurisdiction = jurisdiction
GROUP BY vehicle_id
