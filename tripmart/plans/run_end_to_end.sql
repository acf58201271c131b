SELECT CASE WHEN pickup_datetime IS NOT NULL
            THEN dense_rank() OVER (ORDER BY pickup_datetime NULLS FIRST) END::INT AS time_id,
       dense_rank() OVER (ORDER BY trip_distance)::INT AS distance_id,
       trip_distance, trip_duration_minutes, fare_amount, cost_per_mile
FROM delivered
