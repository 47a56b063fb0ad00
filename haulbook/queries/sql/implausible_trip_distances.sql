WITH compared AS (
    SELECT *, end_odometer - start_odometer AS measured_km,
           median(distance_km) FILTER (distance_km > 0) OVER route AS typical_km,
           count(*) FILTER (distance_km > 0) OVER route AS samples
    FROM trip_records
    WHERE 'Unknown' NOT IN (origin_jurisdiction, destination_jurisdiction)
      AND (origin_city <> destination_city OR origin_jurisdiction <> destination_jurisdiction)
    WINDOW route AS (PARTITION BY origin_city, origin_jurisdiction, destination_city, destination_jurisdiction)
)
SELECT trip_id, vehicle_id, distance_km, typical_km,
       CASE WHEN start_odometer > 0 AND measured_km BETWEEN typical_km / 3 AND typical_km * 3
            THEN measured_km ELSE typical_km END AS suggested_km,
       CASE WHEN start_odometer > 0 AND measured_km BETWEEN typical_km / 3 AND typical_km * 3
            THEN 'odometer' ELSE 'route' END AS basis
FROM compared
WHERE samples >= 5 AND distance_km NOT BETWEEN typical_km / 3 AND typical_km * 3
