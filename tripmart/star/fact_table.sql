SELECT time_id, distance_id, trip_distance, trip_duration_minutes, fare_amount, cost_per_mile
FROM facts
