SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount
FROM (
    SELECT *, md5(concat(epoch_us(tpep_pickup_datetime), '|', epoch_us(tpep_dropoff_datetime))) AS digest
    FROM raw_trips
)
WHERE ('0x' || digest[:8])::BIGINT % 10 = 0
