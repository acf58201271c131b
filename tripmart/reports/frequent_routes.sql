SELECT pu_location_id, do_location_id, time_of_day, count(*) AS approx_trips
FROM routed
WHERE pickup_datetime IS NOT NULL
GROUP BY pu_location_id, do_location_id, time_of_day
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
