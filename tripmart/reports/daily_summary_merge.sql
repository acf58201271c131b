SELECT pickup_date, distance_category,
       count(*) AS trips, sum(fare_amount) AS total_fare, sum(trip_distance) AS total_miles,
       max(fare_amount) AS max_fare,
       CASE WHEN min(load_no) = 2 THEN 'inserted'
            WHEN max(load_no) = 1 THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM loads
WHERE isfinite(trip_distance) AND isfinite(fare_amount)
GROUP BY pickup_date, distance_category
