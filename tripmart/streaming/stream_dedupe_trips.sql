SELECT DISTINCT
       vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
       trip_distance, fare_amount
FROM raw_trips
