SELECT coalesce(file_path, line) AS file_name,
       CASE WHEN file_path = line THEN 'ingested'
            WHEN file_path IS NULL THEN 'gone'
            WHEN file_path LIKE '%.parquet' AND file_path NOT LIKE '%/%' THEN 'pending'
            ELSE 'ignored' END AS status,
       coalesce(copies, 0) AS manifest_lines,
       octet_length(file_bytes) AS size_bytes
FROM upload_files
FULL JOIN (SELECT file_name AS line, count(*) AS copies FROM upload_manifest GROUP BY ALL)
       ON file_path = line
