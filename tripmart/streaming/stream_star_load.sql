SELECT pickup_datetime, trip_distance, distance_category, fare_amount
FROM accepted
