SELECT file_path,
       first_value(file_path) OVER (PARTITION BY file_bytes ORDER BY modified_at, file_path) AS original_path,
       octet_length(file_bytes) AS size_bytes
FROM upload_files
WHERE octet_length(file_bytes) > 0
QUALIFY file_path <> original_path
