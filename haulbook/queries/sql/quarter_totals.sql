-- uses: jurisdiction_facts
SELECT vehicle_id, quarter, jurisdiction, count(*) FILTER (is_trip) AS trips, count(*) FILTER (NOT is_trip) AS receipts,
       sum(km) AS total_km, sum(liters) AS total_liters
FROM jurisdiction_facts
GROUP BY ALL
