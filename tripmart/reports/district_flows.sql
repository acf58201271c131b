SELECT origin.district AS pickup_district,
       destination.district AS dropoff_district,
       count(*) AS trips,
       sum(fare_amount) AS total_fare,
       avg(trip_distance) AS avg_miles,
       trips / sum(count(*)) OVER (PARTITION BY origin.district) AS origin_share
FROM measurable
LEFT JOIN taxi_zones AS origin ON origin.location_id = pu_location_id
LEFT JOIN taxi_zones AS destination ON destination.location_id = do_location_id
GROUP BY origin.district, destination.district
