SELECT receipt_id, vehicle_id, quantity,
       first_value(receipt_id) OVER purchase AS first_receipt_id, count(*) OVER purchase AS claims,
       CASE WHEN vehicle_id <> first_value(vehicle_id) OVER purchase THEN 'other_vehicle'
            WHEN source_key <> first_value(source_key) OVER purchase THEN 'other_document'
            ELSE 'same_document' END AS kind
FROM fuel_receipts
WHERE purchase_date IS NOT NULL AND quantity > 0 AND total_amount > 0
WINDOW purchase AS (
    PARTITION BY purchase_date, jurisdiction, station_city, quantity, total_amount
    ORDER BY processed_at, receipt_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY receipt_id <> first_receipt_id
