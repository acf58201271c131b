SELECT pu_location_id,
       count(*) AS trips,
       avg((tip_amount > 0)::INT) AS tipped_share,
       sum(tip_amount) / sum(fare_amount) AS tip_rate,
       median(tip_amount / fare_amount) AS median_tip_rate
FROM measurable
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0 AND isfinite(tip_amount)
GROUP BY pu_location_id
