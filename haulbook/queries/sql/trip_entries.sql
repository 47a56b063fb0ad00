-- uses: trips_with_day
SELECT *, entry.key AS jurisdiction, entry.value AS split_percentage, distance_km * entry.value / 100 AS km
FROM (SELECT *, unnest(map_entries(jurisdiction_breakdown)) AS entry FROM trips_with_day)
