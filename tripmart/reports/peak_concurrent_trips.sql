WITH pieces AS (
    SELECT hour_start,
           greatest(pickup_datetime, hour_start) AS enters,
           least(dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS leaves
    FROM (
        SELECT pickup_datetime, dropoff_datetime,
               unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
        FROM measurable
        WHERE dropoff_datetime > pickup_datetime
          AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
    )
),
levels AS (
    SELECT hour_start, sum(change) OVER (PARTITION BY hour_start ORDER BY instant) AS under_way
    FROM (SELECT hour_start, unnest([enters, leaves]) AS instant, unnest([1, -1]) AS change FROM pieces)
)
SELECT hour_start,
       count(*) AS active_trips,
       (SELECT max(under_way) FROM levels WHERE hour_start = pieces.hour_start)::BIGINT AS peak_trips,
       sum(epoch_us(leaves) - epoch_us(enters)) / 60e6 AS occupied_minutes
FROM pieces
GROUP BY hour_start
