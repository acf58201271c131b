SELECT pu_location_id,
       row_number() OVER (PARTITION BY pu_location_id ORDER BY count(*) DESC, do_location_id)::INT AS place,
       do_location_id,
       zone_name AS destination_name,
       count(*) AS trips,
       trips / sum(count(*)) OVER (PARTITION BY pu_location_id) AS origin_share
FROM routed
LEFT JOIN taxi_zones ON location_id = do_location_id
GROUP BY pu_location_id, do_location_id, zone_name
QUALIFY place <= 5
