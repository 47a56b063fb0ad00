-- uses: odometer_gaps, daily_log_totals
SELECT *, CASE WHEN trip_gaps > 0 AND flagged_day_rows > 0 THEN 'confirmed'
               WHEN flagged_day_rows > 0 THEN 'false_alarm'
               WHEN trip_gaps > 0 THEN 'missed' ELSE 'clean' END AS finding
FROM (
    SELECT vehicle_id,
           (SELECT count(*) FROM odometer_gaps g WHERE g.vehicle_id = t.vehicle_id) AS trip_gaps,
           (SELECT count(*) FROM daily_log_totals d WHERE d.vehicle_id = t.vehicle_id AND has_odo_gap = 1)
               AS flagged_day_rows,
           count(*) FILTER (cardinality(jurisdiction_breakdown) >= 2) AS split_trips,
           count(*) FILTER (coalesce(cardinality(jurisdiction_breakdown), 0) = 0) AS dropped_trips
    FROM trip_records t
    GROUP BY vehicle_id
)
