SELECT DISTINCT trip_distance + 0.0 AS trip_distance, distance_category, distance_id
FROM facts
