WITH once AS (
    SELECT row_number() OVER () AS trip, pu_location_id, do_location_id, pickup_datetime AS pickup
    FROM (
        SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
                        trip_distance, fare_amount
        FROM routed WHERE pickup_datetime IS NOT NULL
    )
),
partnered AS (
    SELECT a.*, count(b.trip) AS partners,
           count(b.trip) FILTER ((b.pickup, b.trip) < (a.pickup, a.trip)) AS earlier_partners
    FROM once AS a LEFT JOIN once AS b
      ON a.pu_location_id = b.pu_location_id AND a.do_location_id = b.do_location_id
     AND a.trip <> b.trip AND abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 300e6
    GROUP BY ALL
),
chained AS (
    SELECT *, count(*) FILTER (earlier_partners = 0)
              OVER (PARTITION BY pu_location_id, do_location_id ORDER BY pickup, trip) AS chain
    FROM partnered
)
SELECT pu_location_id, do_location_id,
       count(*) AS trips,
       count(*) FILTER (partners > 0) AS shareable_trips,
       sum(earlier_partners)::BIGINT AS partner_pairs,
       count(*) FILTER (place % 2 = 0) AS rides_saved
FROM (SELECT *, row_number() OVER (PARTITION BY pu_location_id, do_location_id, chain) AS place FROM chained)
GROUP BY ALL
