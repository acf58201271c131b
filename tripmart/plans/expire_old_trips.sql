SELECT pickup_date,
       count(*) FILTER (is_expired) AS archived_rows,
       count(*) FILTER (NOT is_expired) AS processed_rows,
       processed_rows AS fact_rows,
       count(DISTINCT time_id) FILTER (NOT is_expired) AS time_rows,
       min(time_id) FILTER (NOT is_expired) AS first_time_id
FROM (
    SELECT pickup_date,
           coalesce(pickup_date < DATE '2024-01-01', false) AS is_expired,
           dense_rank() OVER (ORDER BY pickup_datetime NULLS FIRST)::INT AS time_id
    FROM accepted
)
GROUP BY pickup_date
