SELECT source_file,
       row_number() OVER (
           PARTITION BY source_file
           ORDER BY pickup_datetime NULLS FIRST, dropoff_datetime NULLS FIRST, trip_distance, fare_amount
       ) AS trip_no,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount
FROM accepted
