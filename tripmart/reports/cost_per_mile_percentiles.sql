SELECT time_of_day, distance_category,
       count(*) AS trips,
       quantile_cont(cost_per_mile, 0.25) AS p25,
       quantile_cont(cost_per_mile, 0.50) AS p50,
       quantile_cont(cost_per_mile, 0.75) AS p75,
       quantile_cont(cost_per_mile, 0.90) AS p90,
       quantile_cont(cost_per_mile, 0.99) AS p99
FROM dated
WHERE trip_distance > 0
GROUP BY ALL
