WITH file_dates AS (
    SELECT source_file, pickup_date AS file_date
    FROM described
    WHERE pickup_date IS NOT NULL
    GROUP BY source_file, pickup_date
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, pickup_date) = 1
)
SELECT source_file, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       (pickup_date - file_date)::INT AS days_off,
       file_date + pickup_datetime::TIME AS likely_pickup,
       CASE WHEN abs(dropoff_datetime::DATE - pickup_date) <= 365
            THEN likely_pickup + (dropoff_datetime - pickup_datetime)
            ELSE dropoff_datetime END AS likely_dropoff
FROM described JOIN file_dates USING (source_file)
WHERE abs(pickup_date - file_date) > 365
