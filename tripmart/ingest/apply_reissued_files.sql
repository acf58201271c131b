SELECT source_file, revision, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount
FROM newest_reissues
UNION ALL
SELECT source_file, 0, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount
FROM raw_trips
WHERE source_file NOT IN (SELECT source_file FROM reissued_trips)
