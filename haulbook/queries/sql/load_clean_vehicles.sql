-- uses: validate_fleet
SELECT * EXCLUDE (vehicle_has_any_anomaly) FROM validate_fleet WHERE NOT vehicle_has_any_anomaly
