WITH readings AS (
    SELECT vendor_id,
           date_trunc('month', pickup_date)::DATE AS pickup_month,
           unnest(['trip_distance', 'fare_amount', 'trip_minutes']) AS measure,
           floor(ln(1 + unnest([trip_distance, fare_amount, minutes])) * 20) AS band
    FROM sound
),
shares AS (
    SELECT vendor_id, pickup_month, measure, up_to,
           count(*) AS size, avg((band <= up_to)::INT) AS share
    FROM (SELECT *, unnest(range(130)) AS up_to FROM readings)
    GROUP BY ALL
),
shifts AS (
    SELECT later.vendor_id, later.pickup_month, later.measure,
           later.size AS trips,
           earlier.size AS previous_trips,
           max(abs(later.share - earlier.share)) AS shift
    FROM shares AS later
    JOIN shares AS earlier
      ON later.vendor_id IS NOT DISTINCT FROM earlier.vendor_id
     AND later.measure = earlier.measure
     AND later.up_to = earlier.up_to
     AND later.pickup_month = earlier.pickup_month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, shift > greatest(0.05, 1.95 * sqrt(1 / trips + 1 / previous_trips)) AS drifted FROM shifts
