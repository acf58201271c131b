WITH gaps AS (
    SELECT vendor_id, payment_type,
           total_amount - (
               coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(transit_tax, 0)
               + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
               + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0)
           ) AS gap
    FROM raw_trips
)
SELECT vendor_id, payment_type,
       count(*) AS trips,
       count(*) FILTER (isfinite(gap)) AS checked_trips,
       count(*) FILTER (isfinite(gap) AND gap > 0.005) AS overstated_trips,
       count(*) FILTER (isfinite(gap) AND gap < -0.005) AS understated_trips,
       coalesce(sum(gap) FILTER (isfinite(gap) AND gap > 0.005), 0) AS overstated_amount,
       coalesce(sum(-gap) FILTER (isfinite(gap) AND gap < -0.005), 0) AS understated_amount
FROM gaps
GROUP BY ALL
