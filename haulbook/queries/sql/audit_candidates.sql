-- uses: validate_fleet, provinces
SELECT jurisdiction,
       row_number() OVER (PARTITION BY jurisdiction ORDER BY count(log_date) DESC, sum(day_rows) DESC, vehicle_id)
           ::INTEGER AS audit_rank,
       vehicle_id, count(log_date) AS flagged_days, sum(day_rows)::BIGINT AS flagged_rows,
       coalesce(sum(day_km) FILTER (log_date IS NOT NULL), 0) AS flagged_km
FROM (
    SELECT jurisdiction, vehicle_id, log_date, count(*) AS day_rows, any_value(total_km) AS day_km
    FROM validate_fleet
    WHERE jurisdiction IN (FROM provinces) AND (
        anomaly_unreasonable_mpg OR anomaly_missing_fuel OR anomaly_logical_mismatch
        OR anomaly_unknown_jurisdiction OR anomaly_gap_miles
    )
    GROUP BY ALL
)
GROUP BY jurisdiction, vehicle_id
QUALIFY audit_rank <= 20
