-- uses: receipts_with_day
SELECT *, CASE WHEN price_per_liter < median_price / 2 THEN 'low'
               WHEN price_per_liter > median_price * 2 THEN 'high' END AS direction
FROM (
    SELECT receipt_id, vehicle_id, jurisdiction, purchase_date[:7] AS purchase_month,
           total_amount / quantity AS price_per_liter,
           median(total_amount / quantity) OVER (PARTITION BY jurisdiction, purchase_date[:7]) AS median_price
    FROM receipts_with_day
    WHERE quantity > 0 AND total_amount > 0 AND jurisdiction IS NOT NULL AND on_day IS NOT NULL
)
WHERE direction IS NOT NULL
