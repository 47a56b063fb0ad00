-- uses: receipts_with_day, trip_entries
SELECT receipt_id, r.vehicle_id,
       CASE WHEN r.on_day IS NULL OR r.jurisdiction IS NULL THEN 'uncheckable'
            WHEN min(e.trip_id) IS NULL THEN 'pending' ELSE 'confirmed' END AS status,
       min(e.trip_id) AS trip_id
FROM receipts_with_day r
LEFT JOIN (FROM trip_entries WHERE split_percentage > 0) e
    ON e.vehicle_id = r.vehicle_id AND e.jurisdiction = r.jurisdiction
    AND e.on_day BETWEEN r.on_day - 1 AND r.on_day + 1
GROUP BY receipt_id, r.vehicle_id, r.on_day, r.jurisdiction
