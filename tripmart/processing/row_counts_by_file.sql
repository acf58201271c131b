SELECT source_file,
       count(*) AS loaded_rows,
       count(*) FILTER (is_accepted) AS processed_rows,
       count(*) FILTER (NOT is_accepted) AS rejected_rows,
       count(*) FILTER (is_accepted AND pickup_datetime IS NULL) AS undated_rows
FROM described
GROUP BY ROLLUP (source_file)
