SELECT year, month, time_of_day,
       count(*) FILTER (distance_category = 'Very Short') AS very_short_trips,
       count(*) FILTER (distance_category = 'Short') AS short_trips,
       count(*) FILTER (distance_category = 'Medium') AS medium_trips,
       count(*) FILTER (distance_category = 'Long') AS long_trips,
       count(*) FILTER (distance_category = 'Very Long') AS very_long_trips,
       count(*) AS trips
FROM dated
GROUP BY ALL
