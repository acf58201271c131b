SELECT pickup_date, span_start, span_trips, day_trips
FROM (SELECT pickup_date, count(*) AS day_trips FROM dated GROUP BY ALL)
JOIN (
    SELECT date_trunc('minute', pickup_datetime) - to_minutes(back) AS span_start, count(*) AS span_trips
    FROM (SELECT pickup_datetime, unnest(range(60)) AS back FROM dated)
    GROUP BY ALL
) ON span_start::DATE = pickup_date
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY span_trips DESC, span_start) = 1
