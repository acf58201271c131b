SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       CASE WHEN trip_distance IS NULL THEN 'null_distance'
            WHEN trip_distance < 0 THEN 'negative_distance'
            WHEN fare_amount IS NULL THEN 'null_fare'
            ELSE 'negative_fare' END AS reason
FROM described
WHERE NOT is_accepted
