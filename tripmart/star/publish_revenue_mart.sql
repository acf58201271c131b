SELECT tpep_pickup_datetime, fare_amount, tip_amount, total_amount,
       pu_location_id, origin.district AS pu_district,
       do_location_id, destination.district AS do_district,
       vendor_id, rate_code, payment_type
FROM accepted
LEFT JOIN taxi_zones AS origin ON origin.location_id = pu_location_id
LEFT JOIN taxi_zones AS destination ON destination.location_id = do_location_id
