WITH ranges AS (
    FROM trip_records WHERE start_odometer > 0 AND end_odometer > start_odometer
), shared AS (
    SELECT a.trip_id, a.vehicle_id,
           greatest(a.start_odometer, b.start_odometer) AS low, least(a.end_odometer, b.end_odometer) AS high
    FROM ranges a
    JOIN ranges b ON a.vehicle_id = b.vehicle_id AND a.trip_id <> b.trip_id
                 AND a.start_odometer < b.end_odometer AND b.start_odometer < a.end_odometer
)
SELECT trip_id, vehicle_id, count(*) AS overlapping_trips, sum(greatest(high - greatest(low, covered), 0)) AS shared_km
FROM (
    SELECT *, max(high) OVER (
        PARTITION BY trip_id ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM shared
)
GROUP BY ALL
