SELECT pu_location_id, do_location_id, tpep_pickup_datetime, trip_distance, fare_amount,
       route_trips, usual_miles
FROM routed
JOIN (
    SELECT pu_location_id, do_location_id,
           count(*) AS route_trips,
           list_sort(list(trip_distance))[(count(*) + 1) // 2] AS usual_miles
    FROM routed
    WHERE trip_distance > 0 AND pu_location_id <> do_location_id
    GROUP BY pu_location_id, do_location_id
) USING (pu_location_id, do_location_id)
WHERE route_trips >= 5 AND trip_distance > 2 * usual_miles
