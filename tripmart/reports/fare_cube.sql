SELECT coalesce(time_of_day, 'all') AS time_of_day,
       coalesce(day_type, 'all') AS day_type,
       coalesce(distance_category, 'all') AS distance_category,
       count(*) AS trips, sum(fare_amount) AS total_fare, sum(trip_distance) AS total_miles,
       avg(cost_per_mile) AS avg_cost_per_mile
FROM dated
GROUP BY CUBE (dated.time_of_day, dated.day_type, dated.distance_category)
HAVING trips > 0
