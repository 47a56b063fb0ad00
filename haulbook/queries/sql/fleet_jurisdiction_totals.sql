-- uses: jurisdiction_facts, vehicle_verdicts
SELECT quarter, jurisdiction, count(DISTINCT vehicle_id) AS vehicles,
       coalesce(sum(km), 0) AS total_km, coalesce(sum(liters), 0) AS total_liters,
       coalesce(sum(km) FILTER (vehicle_has_any_anomaly), 0) AS held_km,
       coalesce(sum(liters) FILTER (vehicle_has_any_anomaly), 0) AS held_liters
FROM jurisdiction_facts LEFT JOIN vehicle_verdicts USING (vehicle_id)
GROUP BY CUBE (quarter, jurisdiction)
HAVING count(*) > 0
