-- uses: receipts_with_day
SELECT receipt_id, vehicle_id, purchase_date, quantity, day_liters, capacity_liters,
       CASE WHEN quantity > capacity_liters THEN 'single' ELSE 'day' END AS kind
FROM (
    SELECT r.*, tank_liters, round(list_sum(tank_liters), 6) AS capacity_liters
    FROM (
        SELECT *, CASE WHEN on_day IS NOT NULL
                       THEN round(sum(quantity) OVER (PARTITION BY vehicle_id, on_day), 6) END AS day_liters
        FROM receipts_with_day WHERE quantity > 0
    ) r
    JOIN vehicles v ON v.vehicle_id = r.vehicle_id AND (on_day IS NULL OR valid_from <= on_day)
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY valid_from DESC, entry_id DESC) = 1
)
WHERE len(list_filter(tank_liters, lambda liters: liters > 0)) = len(tank_liters)
  AND (quantity > capacity_liters OR day_liters > capacity_liters)
