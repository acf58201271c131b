SELECT pickup_date, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount
FROM accepted
WHERE pickup_date BETWEEN DATE '2023-12-29' AND DATE '2024-01-04'
