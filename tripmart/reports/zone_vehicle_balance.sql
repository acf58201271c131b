WITH events AS (
    SELECT unnest([pu_location_id, do_location_id]) AS location_id,
           unnest([pickup_datetime, dropoff_datetime]) AS instant,
           unnest([-1, 1]) AS change
    FROM routed
    WHERE dropoff_datetime > pickup_datetime
      AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
),
levels AS (
    SELECT *, instant::DATE AS service_date,
           sum(change) OVER in_order AS level,
           epoch_us(lead(instant, 1, instant::DATE + INTERVAL 1 DAY) OVER in_order) - epoch_us(instant) AS lasts
    FROM events
    WINDOW in_order AS (PARTITION BY location_id, instant::DATE ORDER BY instant)
)
SELECT location_id, service_date,
       count(*) FILTER (change < 0) AS pickups,
       count(*) FILTER (change > 0) AS dropoffs,
       greatest(-min(level), 0)::BIGINT AS vehicles_needed,
       (vehicles_needed * 86400000000 + sum(level * lasts)) / 60e6 AS idle_minutes
FROM levels
GROUP BY location_id, service_date
