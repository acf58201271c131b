SELECT file_path AS source_file,
       count(raw_trips.source_file) AS landed_rows,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM source_files
LEFT JOIN raw_trips ON raw_trips.source_file = file_path
WHERE file_path NOT IN (FROM ingest_manifest)
GROUP BY file_path
