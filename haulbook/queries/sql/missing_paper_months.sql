-- uses: dated_records
SELECT span.vehicle_id, strftime(first_day, '%Y-%m') AS activity_month,
       count(*) FILTER (is_trip) AS trips, count(*) FILTER (NOT is_trip) AS receipts,
       CASE WHEN trips = 0 AND receipts = 0 THEN 'both' WHEN trips = 0 THEN 'log' ELSE 'receipts' END AS missing
FROM (
    SELECT vehicle_id,
           unnest(generate_series(date_trunc('month', min(on_day)), max(on_day), INTERVAL 1 MONTH)) AS first_day
    FROM dated_records
    GROUP BY vehicle_id
) span
LEFT JOIN dated_records r ON r.vehicle_id = span.vehicle_id AND date_trunc('month', r.on_day) = first_day
GROUP BY span.vehicle_id, first_day
HAVING trips = 0 OR receipts = 0
