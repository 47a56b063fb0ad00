SELECT trip_id, vehicle_id,
       CASE WHEN coalesce(len(percents), 0) = 0 THEN 'no_entries'
            WHEN list_count(percents) < len(percents) OR list_min(percents) < 0 OR list_max(percents) > 100
                THEN 'bad_percent'
            WHEN percent_sum <> 100 THEN 'bad_sum'
            WHEN origin_jurisdiction <> 'Unknown' AND NOT coalesce(origin_percent > 0, false) THEN 'end_missing'
            WHEN destination_jurisdiction <> 'Unknown' AND NOT coalesce(destination_percent > 0, false)
                THEN 'end_missing'
       END AS problem,
       percent_sum, distance_km * (100 - percent_sum) / 100 AS unapportioned_km
FROM (
    SELECT *, map_values(jurisdiction_breakdown) AS percents,
           round(coalesce(list_sum(percents), 0), 6) AS percent_sum,
           jurisdiction_breakdown[origin_jurisdiction] AS origin_percent,
           jurisdiction_breakdown[destination_jurisdiction] AS destination_percent
    FROM trip_records
)
WHERE problem IS NOT NULL
