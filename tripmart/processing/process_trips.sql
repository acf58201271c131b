SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       pickup_datetime, dropoff_datetime, pickup_date, trip_duration_minutes, cost_per_mile
FROM accepted
