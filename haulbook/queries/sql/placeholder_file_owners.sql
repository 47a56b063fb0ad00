WITH RECURSIVE logs AS (
    SELECT vehicle_id, source_key, count(*) AS trips,
           first({city: lower(origin_city), km: start_odometer} ORDER BY row_no, trip_id, load_no)
               FILTER (start_odometer > 0) AS opening,
           last({city: lower(destination_city), km: end_odometer} ORDER BY row_no, trip_id, load_no)
               FILTER (end_odometer > 0) AS closing
    FROM (SELECT *, 0 AS load_no FROM trip_records UNION ALL BY NAME SELECT *, 1 AS load_no FROM further_trips)
    GROUP BY vehicle_id, source_key
), follows AS (
    SELECT [a.vehicle_id, a.source_key] AS one, [b.vehicle_id, b.source_key] AS other
    FROM logs a JOIN logs b ON a.closing.city = b.opening.city AND abs(a.closing.km - b.opening.km) <= 1
), reached (source_key, log) AS (
    SELECT source_key, [vehicle_id, source_key] FROM logs WHERE vehicle_id = 'abcd'
    UNION
    SELECT source_key, other
    FROM reached JOIN (FROM follows UNION ALL SELECT other, one FROM follows) ON one = log
    WHERE log[1] = 'abcd'
)
SELECT source_key, trips, count(DISTINCT nullif(log[1], 'abcd')) AS candidates,
       CASE candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'assigned' ELSE 'ambiguous' END AS status,
       CASE candidates WHEN 1 THEN min(nullif(log[1], 'abcd')) END AS owner_vehicle_id
FROM reached JOIN (FROM logs WHERE vehicle_id = 'abcd') USING (source_key)
GROUP BY source_key, trips
