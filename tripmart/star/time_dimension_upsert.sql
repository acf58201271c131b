SELECT * EXCLUDE (first_load),
       row_number() OVER (ORDER BY first_load, pickup_datetime NULLS FIRST)::INT AS time_id,
       first_load = 2 AS is_new
FROM (
    SELECT pickup_datetime, pickup_date, hour_of_day, day_of_week, month, year, time_of_day, day_type,
           min(load_no) AS first_load
    FROM loads
    GROUP BY ALL
)
