WITH runs (run_no, run_time) AS (
    VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2024-02-01'),
           (3, TIMESTAMP 'infinity'), (4, TIMESTAMP 'infinity')
),
files AS (
    SELECT modified_at, (SELECT count(*) FROM raw_trips WHERE source_file = file_path) AS file_rows
    FROM trip_files
    WHERE file_path IN (FROM source_files)
)
SELECT run_no,
       count(modified_at) AS files_found,
       files_found - lag(count(modified_at), 1, 0) OVER (ORDER BY run_no) AS new_files,
       files_found AS total_files,
       coalesce(sum(file_rows), 0)::BIGINT AS total_rows
FROM runs
LEFT JOIN files ON modified_at < run_time
GROUP BY run_no
