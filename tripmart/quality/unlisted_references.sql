WITH unlisted (column_name, value, pickup) AS (
    SELECT 'pu_location_id', pu_location_id::VARCHAR, tpep_pickup_datetime FROM raw_trips
    WHERE pu_location_id NOT IN (SELECT location_id FROM taxi_zones)
    UNION ALL
    SELECT 'do_location_id', do_location_id::VARCHAR, tpep_pickup_datetime FROM raw_trips
    WHERE do_location_id NOT IN (SELECT location_id FROM taxi_zones)
    UNION ALL
    SELECT 'source_file', source_file, tpep_pickup_datetime FROM raw_trips
    WHERE source_file NOT IN (SELECT file_path FROM trip_files)
)
SELECT column_name, value, count(*) AS trips, min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM unlisted
WHERE value IS NOT NULL
GROUP BY ALL
