FROM raw_trips
UNION ALL BY NAME
SELECT * EXCLUDE (iso, pickup_datetime, dropoff_datetime)
         REPLACE (pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime)
FROM parsed_legacy
