SELECT time_id, distance_id, trip_distance, trip_duration_minutes, fare_amount, cost_per_mile,
       pickup_datetime,
       CASE WHEN time_id IS NOT NULL THEN time_of_day END AS time_of_day,
       CASE WHEN time_id IS NOT NULL THEN day_type END AS day_type,
       distance_category
FROM facts
