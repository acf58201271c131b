WITH days AS (
    SELECT pickup_date, count(*) AS trips, sum(fare_amount) AS total_fare FROM dated GROUP BY ALL
)
SELECT *,
       (SELECT sum(total_fare) FROM days
        WHERE pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date) / 7 AS avg_fare_7d,
       (SELECT sum(total_fare) FROM days
        WHERE pickup_date BETWEEN date_trunc('month', d.pickup_date) AND d.pickup_date) AS month_to_date_fare,
       total_fare / (SELECT nullif(total_fare, 0) FROM days
                     WHERE pickup_date = d.pickup_date - 7) AS week_ratio
FROM days AS d
