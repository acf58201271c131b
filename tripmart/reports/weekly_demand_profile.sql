SELECT day_of_week, hour_of_day,
       count(fare_amount) AS trips,
       trips / nullif(sum(count(fare_amount)) OVER (PARTITION BY day_of_week), 0) AS share_of_day,
       avg(fare_amount) AS avg_fare,
       rank() OVER (ORDER BY count(fare_amount) DESC)::INT AS busy_rank
FROM (SELECT (range // 24 + 1)::INT AS day_of_week, (range % 24)::INT AS hour_of_day FROM range(168))
LEFT JOIN dated USING (day_of_week, hour_of_day)
GROUP BY day_of_week, hour_of_day
