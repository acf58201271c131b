SELECT vendor_id, delay_days, trips,
       CASE WHEN delay_days IS NOT NULL
            THEN sum(trips) OVER (PARTITION BY vendor_id ORDER BY delay_days NULLS LAST)
                 / sum(trips) OVER (PARTITION BY vendor_id, delay_days IS NULL) END AS arrived_share
FROM (
    SELECT vendor_id, (modified_at::DATE - pickup_date)::INT AS delay_days, count(*) AS trips
    FROM described
    LEFT JOIN trip_files ON file_path = source_file
    GROUP BY ALL
)
