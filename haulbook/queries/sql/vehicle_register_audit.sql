-- uses: trips_with_day, receipts_with_day
WITH fuels (spelling, fuel) AS (
    VALUES ('DIESEL', 'diesel'), ('DIÉSEL', 'diesel'), ('ULSD', 'diesel'),
           ('GASOLINE', 'gasoline'), ('REGULAR', 'gasoline')
), papers AS (
    SELECT 'trip ' || trip_id AS paper, vehicle_id, on_day, NULL AS fuel_type, NULL AS quantity FROM trips_with_day
    UNION ALL
    SELECT 'receipt ' || receipt_id, vehicle_id, on_day, fuel_type, quantity FROM receipts_with_day
), entered AS (
    SELECT paper, p.vehicle_id, quantity, entry_id, bought.fuel <> burnt.fuel AS is_wrong
    FROM papers p
    LEFT JOIN vehicles v ON v.vehicle_id = p.vehicle_id AND valid_from <= coalesce(on_day, 'infinity'::DATE)
    LEFT JOIN fuels bought ON bought.spelling = upper(trim(p.fuel_type, ' '))
    LEFT JOIN fuels burnt ON burnt.spelling = upper(trim(v.fuel_type, ' '))
    QUALIFY row_number() OVER (PARTITION BY paper ORDER BY valid_from DESC, entry_id DESC) = 1
)
SELECT vehicle_id, count(paper) AS records, count(paper) - count(entry_id) AS unregistered_records,
       count(*) FILTER (is_wrong) AS wrong_fuel_receipts,
       coalesce(sum(quantity) FILTER (is_wrong), 0) AS wrong_fuel_liters,
       CASE WHEN records = 0 THEN 'no_records' WHEN unregistered_records > 0 THEN 'unregistered'
            WHEN wrong_fuel_receipts > 0 THEN 'wrong_fuel' ELSE 'matched' END AS finding
FROM entered FULL JOIN (SELECT DISTINCT vehicle_id FROM vehicles) USING (vehicle_id)
GROUP BY vehicle_id
