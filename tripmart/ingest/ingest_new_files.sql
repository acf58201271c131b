SELECT file_path AS file_name, octet_length(file_bytes) AS size_bytes, md5(file_bytes) AS content_md5
FROM upload_files
WHERE file_path LIKE '%.parquet' AND file_path NOT LIKE '%/%'
  AND file_path NOT IN (FROM upload_manifest)
