WITH held AS (
    SELECT DISTINCT source_file, modified_at,
           (vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
            trip_distance + 0, fare_amount + 0) AS trip
    FROM raw_trips LEFT JOIN trip_files ON source_file = file_path
),
traced AS (
    SELECT source_file,
           first(source_file) OVER (PARTITION BY trip ORDER BY modified_at NULLS LAST, source_file) AS origin
    FROM held
),
main_origins AS (
    SELECT source_file, origin AS main_origin, count(*) AS shared
    FROM traced
    WHERE origin <> source_file
    GROUP BY source_file, origin
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY shared DESC, origin) = 1
)
SELECT source_file,
       count(*) AS trips,
       count(*) FILTER (origin <> source_file) AS repeated_trips,
       main_origin,
       coalesce(shared, 0) AS origin_trips,
       origin_trips * 10 >= trips * 9 AS is_resend
FROM traced LEFT JOIN main_origins USING (source_file)
GROUP BY source_file, main_origin, shared
