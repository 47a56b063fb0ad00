-- uses: dated_records
SELECT a.vehicle_id, a.on_day AS activity_day, sum(km) AS window_km, sum(liters) AS window_liters,
       CASE WHEN window_liters > 0 THEN window_km * 0.621371 / (window_liters * 0.264172) END AS mpg,
       coalesce(mpg NOT BETWEEN 5 AND 10, false) AS anomaly_unreasonable_mpg
FROM (SELECT DISTINCT vehicle_id, on_day FROM dated_records) a
JOIN dated_records r ON r.vehicle_id = a.vehicle_id AND r.on_day BETWEEN a.on_day - 29 AND a.on_day
GROUP BY a.vehicle_id, a.on_day
