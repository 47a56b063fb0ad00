-- uses: receipts_with_day, trips_with_day
SELECT receipt_id, r.vehicle_id, trip_id, destination_jurisdiction AS inferred_jurisdiction,
       (r.on_day - t.on_day)::INTEGER AS days_since
FROM receipts_with_day r
LEFT JOIN (FROM trips_with_day WHERE destination_jurisdiction <> 'Unknown') t
    ON t.vehicle_id = r.vehicle_id AND t.on_day <= r.on_day
WHERE r.jurisdiction IS NULL
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY t.on_day DESC, end_odometer DESC, trip_id DESC) = 1
