-- uses: jurisdiction_facts
SELECT vehicle_id, quarter, jurisdiction, count(*) FILTER (late) AS late_records,
       sum(if(late, 0, km)) AS filed_km, sum(if(late, km, 0)) AS late_km,
       sum(if(late, 0, liters)) AS filed_liters, sum(if(late, liters, 0)) AS late_liters
FROM (
    SELECT *, processed_at::DATE >= date_trunc('quarter', on_day) + INTERVAL 4 MONTH AS late
    FROM jurisdiction_facts
    WHERE on_day IS NOT NULL
)
GROUP BY ALL
HAVING late_records > 0
