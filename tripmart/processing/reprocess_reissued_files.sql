WITH versions AS (
    SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
           1 AS was, (source_file NOT IN (SELECT source_file FROM reissued_trips))::INT AS stays
    FROM accepted
    UNION ALL
    SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, 0, 1
    FROM newest_reissues
    WHERE trip_distance >= 0 AND fare_amount >= 0
),
copies AS (
    SELECT * EXCLUDE (was, stays), sum(was) AS old_copies, sum(stays) AS new_copies
    FROM versions
    GROUP BY ALL
)
SELECT tpep_pickup_datetime::DATE AS pickup_date,
       sum(old_copies)::BIGINT AS rows_before,
       sum(new_copies - old_copies)::BIGINT AS rows_added,
       sum(new_copies)::BIGINT AS rows_after,
       bool_or(old_copies <> new_copies) AS touched
FROM copies
GROUP BY ALL
