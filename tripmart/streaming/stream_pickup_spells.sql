SELECT pu_location_id,
       min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup,
       count(*) AS pickups
FROM (
    SELECT *,
           count(*) FILTER (pickup_datetime > previous + INTERVAL 15 MINUTE)
               OVER (PARTITION BY pu_location_id ORDER BY pickup_datetime) AS spell
    FROM (
        SELECT pu_location_id, pickup_datetime,
               lag(pickup_datetime) OVER (PARTITION BY pu_location_id ORDER BY pickup_datetime) AS previous
        FROM described
        WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL
    )
)
GROUP BY pu_location_id, spell
