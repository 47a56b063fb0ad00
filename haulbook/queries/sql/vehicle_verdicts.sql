-- uses: validate_fleet
SELECT vehicle_id, count(*) AS row_count,
       count(*) FILTER (anomaly_unreasonable_mpg) AS mpg_rows,
       count(*) FILTER (anomaly_missing_fuel) AS missing_fuel_rows,
       count(*) FILTER (anomaly_logical_mismatch) AS mismatch_rows,
       count(*) FILTER (anomaly_unknown_jurisdiction) AS unknown_rows,
       count(*) FILTER (anomaly_gap_miles) AS gap_rows,
       vehicle_has_any_anomaly
FROM validate_fleet
GROUP BY ALL
