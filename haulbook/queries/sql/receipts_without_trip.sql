-- uses: receipts_with_day, trip_entries
SELECT * FROM (
    SELECT receipt_id, r.vehicle_id, r.jurisdiction, purchase_date, quantity,
           v.on_day AS nearest_trip_day, abs(v.on_day - r.on_day)::INTEGER AS days_apart
    FROM receipts_with_day r
    LEFT JOIN (
        SELECT DISTINCT vehicle_id, jurisdiction, on_day
        FROM trip_entries
        WHERE split_percentage > 0 AND on_day IS NOT NULL
    ) v ON v.vehicle_id = r.vehicle_id AND v.jurisdiction = r.jurisdiction
    WHERE r.on_day IS NOT NULL AND quantity > 0 AND r.jurisdiction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY days_apart, nearest_trip_day) = 1
)
WHERE days_apart IS NULL OR days_apart > 1
