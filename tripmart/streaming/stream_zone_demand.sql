SELECT pu_location_id,
       time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(back) AS span_start,
       zone_name,
       count(*) AS pickups
FROM (SELECT pu_location_id, pickup_datetime, unnest([0, 15, 30, 45]) AS back FROM described)
LEFT JOIN taxi_zones ON location_id = pu_location_id
WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL
GROUP BY ALL
