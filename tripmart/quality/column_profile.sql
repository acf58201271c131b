WITH names AS (
    SELECT unnest(['passenger_count', 'trip_distance', 'fare_amount', 'extra', 'transit_tax',
                   'tip_amount', 'tolls_amount', 'congestion_surcharge', 'airport_fee',
                   'total_amount']) AS column_name
),
cells AS (
    SELECT column_name, value, CASE WHEN isfinite(value) THEN value END AS finite, true AS is_cell
    FROM (SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM raw_trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, transit_tax, tip_amount, tolls_amount,
        congestion_surcharge, airport_fee, total_amount))
)
SELECT column_name,
       count(is_cell) - count(value) AS null_values,
       count(value) - count(finite) AS non_finite_values,
       count(finite) AS finite_values,
       count(*) FILTER (finite < 0) AS negative_values,
       count(*) FILTER (finite = 0) AS zero_values,
       count(DISTINCT finite) AS distinct_values,
       min(finite) AS min_value,
       max(finite) AS max_value,
       avg(finite) AS mean_value,
       stddev_pop(finite) AS std_value
FROM names
LEFT JOIN cells USING (column_name)
GROUP BY column_name
