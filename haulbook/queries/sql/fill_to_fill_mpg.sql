-- uses: trips_with_day, receipts_with_day
SELECT f.vehicle_id, fill_day, previous_fill_day, count(trip_id) AS trips, coalesce(sum(distance_km), 0) AS total_km,
       liters, total_km * 0.621371 / (liters * 0.264172) AS mpg, mpg NOT BETWEEN 5 AND 10 AS anomaly_unreasonable_mpg
FROM (
    SELECT vehicle_id, on_day AS fill_day, sum(quantity) AS liters,
           lag(on_day) OVER (PARTITION BY vehicle_id ORDER BY on_day) AS previous_fill_day
    FROM receipts_with_day
    WHERE on_day IS NOT NULL AND quantity > 0
    GROUP BY vehicle_id, on_day
) f
LEFT JOIN trips_with_day t ON t.vehicle_id = f.vehicle_id AND t.on_day > previous_fill_day AND t.on_day <= fill_day
WHERE previous_fill_day IS NOT NULL
GROUP BY f.vehicle_id, fill_day, previous_fill_day, liters
