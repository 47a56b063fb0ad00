SELECT vehicle_id, purchase_date AS fuel_date, jurisdiction, sum(quantity::FLOAT::DOUBLE) AS total_liters
FROM fuel_receipts
GROUP BY ALL
