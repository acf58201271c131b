WITH RECURSIVE remaining AS (
    SELECT distance_category, mile_cost, count(*) OVER (PARTITION BY distance_category) AS trips, 0 AS cuts
    FROM measurable
    WHERE trip_distance > 0
    UNION ALL
    SELECT distance_category, mile_cost, trips, cuts + 1
    FROM (
        SELECT *,
               min(mile_cost) OVER category < max(mile_cost) OVER category
               AND abs(mile_cost - avg(mile_cost) OVER category) > 3 * stddev_pop(mile_cost) OVER category AS is_far
        FROM remaining
        WINDOW category AS (PARTITION BY distance_category)
    )
    QUALIFY NOT is_far AND bool_or(is_far) OVER (PARTITION BY distance_category)
)
SELECT distance_category, trips,
       count(*) AS remaining_trips,
       cuts AS rounds,
       avg(mile_cost) AS mean_cost,
       stddev_pop(mile_cost) AS std_cost
FROM remaining
GROUP BY distance_category, trips, cuts
QUALIFY cuts = max(cuts) OVER (PARTITION BY distance_category)
