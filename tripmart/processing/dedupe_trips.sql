SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
       trip_distance, fare_amount,
       count(*) AS copies,
       count(DISTINCT source_file) AS files,
       min(source_file) AS first_file
FROM raw_trips
GROUP BY ALL
