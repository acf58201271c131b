SELECT pickup_date,
       count(*) AS trips,
       ceil(trips / 10000)::BIGINT AS data_files,
       least(trips, 10000) AS largest_file_rows
FROM accepted
GROUP BY pickup_date
