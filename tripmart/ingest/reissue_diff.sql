SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       count(*) FILTER (revision IS NULL) AS old_copies,
       count(revision) AS new_copies
FROM (FROM newest_reissues UNION ALL BY NAME FROM raw_trips)
WHERE source_file IN (SELECT source_file FROM reissued_trips)
GROUP BY ALL
HAVING old_copies <> new_copies
