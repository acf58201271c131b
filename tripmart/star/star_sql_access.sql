SELECT year, month, day_type, distance_category,
       count(*) AS trips, sum(fare_amount) AS total_fare, sum(trip_distance) AS total_miles
FROM dated
GROUP BY ALL
