SELECT pickup_date,
       count(*) FILTER (load_no = 1) AS rows_before,
       count(*) FILTER (load_no = 2) AS rows_added,
       count(*) AS rows_after,
       bool_or(load_no = 2) AS touched
FROM loads
GROUP BY pickup_date
