SELECT CASE WHEN pickup_datetime IS NOT NULL
            THEN dense_rank() OVER (ORDER BY time_load, pickup_datetime NULLS FIRST) END::INT AS time_id,
       dense_rank() OVER (ORDER BY distance_load, trip_distance)::INT AS distance_id,
       trip_distance, fare_amount, load_no
FROM (
    SELECT *,
           min(load_no) OVER (PARTITION BY pickup_datetime) AS time_load,
           min(load_no) OVER (PARTITION BY trip_distance) AS distance_load
    FROM loads
)
