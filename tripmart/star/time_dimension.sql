SELECT DISTINCT
       pickup_datetime, pickup_date, hour_of_day, day_of_week, month, year, time_of_day, day_type,
       dense_rank() OVER (ORDER BY pickup_datetime NULLS FIRST)::INT AS time_id
FROM accepted
