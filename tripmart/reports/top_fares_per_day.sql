SELECT pickup_date,
       row_number() OVER (
           PARTITION BY pickup_date
           ORDER BY fare_amount DESC, trip_distance DESC, pickup_datetime, dropoff_datetime NULLS LAST
       )::INT AS place,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount
FROM dated
QUALIFY place <= 10
