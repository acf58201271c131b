SELECT day_type, hour_of_day, distance_category,
       count(*) AS trips,
       sum(trip_distance) / (sum(seconds) / 3600) AS overall_mph,
       median(trip_distance / (seconds / 3600)) AS median_mph
FROM measurable
WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY ALL
