SELECT source_file, tpep_pickup_datetime, trip_distance, fare_amount, distance_category, mile_cost, q1, q3
FROM measurable
JOIN (
    SELECT distance_category,
           list_sort(list(mile_cost))[(count(*) + 3) // 4] AS q1,
           list_sort(list(mile_cost))[(3 * count(*) + 3) // 4] AS q3
    FROM measurable
    WHERE trip_distance > 0
    GROUP BY distance_category
) USING (distance_category)
WHERE mile_cost < q1 - 3 * (q3 - q1) OR mile_cost > q3 + 3 * (q3 - q1)
