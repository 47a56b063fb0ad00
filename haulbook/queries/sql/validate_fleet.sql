-- uses: daily_log_totals, daily_fuel_totals
SELECT *, bool_or(
    anomaly_unreasonable_mpg OR anomaly_missing_fuel OR anomaly_logical_mismatch
    OR coalesce(anomaly_unknown_jurisdiction OR anomaly_gap_miles, false)
) OVER (PARTITION BY vehicle_id) AS vehicle_has_any_anomaly
FROM (
    SELECT vehicle_id, jurisdiction, log_date, total_km, has_unknown_jur, has_odo_gap, fuel_date, total_liters,
           total_km * 0.621371 AS miles,
           total_liters * 0.264172 AS gallons,
           miles / nullif(gallons, 0) AS mpg,
           coalesce(mpg NOT BETWEEN 5 AND 10, false) AS anomaly_unreasonable_mpg,
           coalesce(miles > 0 AND total_liters IS NULL, false) AS anomaly_missing_fuel,
           coalesce(total_liters > 0 AND coalesce(miles, 0) = 0, false) AS anomaly_logical_mismatch,
           has_unknown_jur = 1 AS anomaly_unknown_jurisdiction,
           has_odo_gap = 1 AS anomaly_gap_miles
    FROM daily_log_totals FULL JOIN daily_fuel_totals USING (vehicle_id, jurisdiction)
)
