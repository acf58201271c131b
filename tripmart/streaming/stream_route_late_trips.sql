SELECT source_file,
       CASE WHEN pickup_datetime IS NULL OR modified_at IS NULL THEN 'unknown'
            WHEN pickup_datetime > modified_at THEN 'future'
            WHEN pickup_datetime < modified_at - INTERVAL 48 HOUR THEN 'late'
            ELSE 'on_time' END AS lane,
       count(*) AS trips,
       min(pickup_datetime) AS first_pickup
FROM described
LEFT JOIN trip_files ON file_path = source_file
GROUP BY ALL
