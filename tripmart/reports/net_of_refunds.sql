SELECT pickup_date,
       count(*) FILTER (fare_amount > 0) AS charges,
       count(*) FILTER (fare_amount < 0) AS refunds,
       count(*) FILTER (fare_amount > 0 AND copy_no <= equal_refunds) AS cancelled_pairs,
       coalesce(sum(fare_amount) FILTER (fare_amount > 0), 0) AS gross_fare,
       coalesce(sum(fare_amount) FILTER (fare_amount > 0 AND copy_no > equal_refunds), 0) AS net_fare
FROM (
    SELECT *,
           row_number() OVER (same_trip ORDER BY fare_amount DESC) AS copy_no,
           count(*) FILTER (fare_amount < 0) OVER same_trip AS equal_refunds
    FROM described
    WHERE pickup_datetime IS NOT NULL AND isfinite(fare_amount) AND fare_amount <> 0
    WINDOW same_trip AS (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime,
                                      pu_location_id, do_location_id, abs(fare_amount))
)
GROUP BY pickup_date
