-- uses: trip_entries, provinces
SELECT vehicle_id, raw_date AS log_date, jurisdiction, sum(km) AS total_km,
       max((jurisdiction NOT IN (FROM provinces))::INTEGER) AS has_unknown_jur,
       max(coalesce(abs(start_odometer - previous_end) > 1, false)::INTEGER) AS has_odo_gap
FROM (
    SELECT *, lag(end_odometer) OVER (
        PARTITION BY vehicle_id ORDER BY raw_date NULLS FIRST, start_odometer, trip_id, jurisdiction
    ) AS previous_end
    FROM trip_entries
)
GROUP BY vehicle_id, raw_date, jurisdiction
