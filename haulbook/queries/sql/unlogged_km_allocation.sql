-- uses: odometer_gaps
SELECT vehicle_id, jurisdiction, count(DISTINCT trip_id) AS gaps, sum(gap_km / 2) AS unlogged_km
FROM (
    SELECT g.*, unnest([earlier.destination_jurisdiction, later.origin_jurisdiction]) AS jurisdiction
    FROM odometer_gaps g
    JOIN trip_records earlier ON earlier.trip_id = g.previous_trip_id
    JOIN trip_records later ON later.trip_id = g.trip_id
    WHERE kind = 'forward'
)
GROUP BY ALL
