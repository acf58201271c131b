SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       pickup_datetime, dropoff_datetime,
       pickup_datetime::DATE AS pickup_date,
       round((floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60, 2) AS trip_duration_minutes,
       CASE WHEN trip_distance = 0 THEN 0
            WHEN abs(fare_amount / trip_distance) < 1e15
            THEN round((fare_amount / trip_distance)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE
            ELSE fare_amount / trip_distance END AS cost_per_mile
FROM parsed_legacy
WHERE coalesce(trip_distance >= 0 AND fare_amount >= 0, false)
