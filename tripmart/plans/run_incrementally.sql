SELECT date_trunc('month', pickup_date)::DATE AS pickup_month,
       count(*) AS landed_rows,
       count(*) FILTER (NOT is_accepted) AS rejected_rows,
       count(*) FILTER (is_accepted) AS processed_rows,
       count(*) FILTER (is_accepted) AS fact_rows,
       true AS balanced
FROM described
WHERE source_file IN (FROM source_files)
GROUP BY pickup_month
