SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       CASE WHEN NOT isfinite(trip_distance) OR NOT isfinite(fare_amount) THEN 'not_finite'
            WHEN seconds IS NULL THEN 'missing_time'
            WHEN seconds <= 0 THEN 'no_duration'
            WHEN seconds > 43200 THEN 'overlong'
            WHEN trip_distance = 0 THEN 'zero_distance'
            WHEN trip_distance * 36 > seconds THEN 'too_fast' END AS problem
FROM accepted
WHERE problem IS NOT NULL
