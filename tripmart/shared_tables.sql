-- The trip rules in DuckDB's dialect, shared by the statements in the packages.
WITH parsed_legacy AS (
    SELECT *,
           try_cast(regexp_extract(trim(tpep_pickup_datetime, ' '), iso) AS TIMESTAMP) AS pickup_datetime,
           try_cast(regexp_extract(trim(tpep_dropoff_datetime, ' '), iso) AS TIMESTAMP) AS dropoff_datetime
    FROM (SELECT *, '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?$' AS iso FROM legacy_trips)
),
described AS (
    SELECT *,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           pickup_datetime::DATE AS pickup_date,
           hour(pickup_datetime)::INT AS hour_of_day,
           (dayofweek(pickup_datetime) + 1)::INT AS day_of_week,
           month(pickup_datetime)::INT AS month,
           year(pickup_datetime)::INT AS year,
           (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime)))::BIGINT AS seconds,
           seconds / 60 AS minutes,
           round(minutes, 2) AS trip_duration_minutes,
           CASE WHEN trip_distance <> 0 THEN fare_amount / trip_distance END AS mile_cost,
           -- Going through text rounds the shortest decimal form rather than the binary value.
           CASE WHEN abs(mile_cost) < 1e15
                THEN round(mile_cost::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE
                ELSE coalesce(mile_cost, 0) END AS cost_per_mile,
           CASE WHEN hour_of_day BETWEEN 6 AND 11 THEN 'morning'
                WHEN hour_of_day BETWEEN 12 AND 17 THEN 'afternoon'
                WHEN hour_of_day BETWEEN 18 AND 21 THEN 'evening'
                ELSE 'night' END AS time_of_day,
           CASE WHEN dayname(pickup_datetime) IN ('Friday', 'Saturday') THEN 'weekend'
                ELSE 'weekday' END AS day_type,
           CASE WHEN trip_distance < 1 THEN 'Very Short'
                WHEN trip_distance < 3 THEN 'Short'
                WHEN trip_distance < 5 THEN 'Medium'
                WHEN trip_distance < 10 THEN 'Long'
                ELSE 'Very Long' END AS distance_category,
           coalesce(trip_distance >= 0 AND fare_amount >= 0, false) AS is_accepted
    FROM raw_trips
),
accepted AS (FROM described WHERE is_accepted),
measurable AS (FROM accepted WHERE isfinite(trip_distance) AND isfinite(fare_amount)),
dated AS (FROM measurable WHERE pickup_datetime IS NOT NULL),
routed AS (FROM measurable WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
sound AS (
    FROM measurable
    WHERE trip_distance > 0 AND trip_distance <= 100
      AND fare_amount > 0 AND fare_amount <= 500
      AND minutes BETWEEN 1 AND 180
),
-- Load 1 is what the manifest lists; load 2 came later.
loads AS (
    SELECT *, CASE WHEN source_file IN (FROM ingest_manifest) THEN 1 ELSE 2 END AS load_no
    FROM accepted
),
facts AS (
    SELECT *,
           CASE WHEN pickup_datetime IS NOT NULL
                THEN dense_rank() OVER (ORDER BY pickup_datetime NULLS FIRST) END::INT AS time_id,
           dense_rank() OVER (ORDER BY trip_distance)::INT AS distance_id
    FROM accepted
),
source_files AS (
    SELECT file_path FROM trip_files WHERE file_path LIKE '%.parquet' AND file_path NOT LIKE '%/%'
),
delivered AS (FROM accepted WHERE source_file IN (FROM source_files)),
newest_reissues AS (
    FROM reissued_trips QUALIFY revision = max(revision) OVER (PARTITION BY source_file)
)
