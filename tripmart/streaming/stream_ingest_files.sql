SELECT source_file,
       count(*) AS landed_rows,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM raw_trips
GROUP BY source_file
