SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM (
    SELECT vendor_id,
           lag(pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY pickup_datetime) AS gap_start,
           pickup_datetime AS gap_end
    FROM described
    WHERE vendor_id IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 60 MINUTE
