SELECT CASE grouping(year, month, pickup_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       year, month, pickup_date,
       count(*) AS trips, sum(fare_amount) AS total_fare, sum(trip_distance) AS total_miles,
       avg(trip_duration_minutes) FILTER (trip_duration_minutes BETWEEN 0 AND 1440) AS avg_duration_minutes
FROM dated
GROUP BY ROLLUP (year, month, pickup_date)
