WITH sets (dimension_set, last_load) AS (VALUES ('current', 2), ('stale', 1)),
members AS (FROM sets JOIN loads ON load_no <= last_load),
times AS (
    SELECT DISTINCT dimension_set,
           dense_rank() OVER (PARTITION BY dimension_set ORDER BY pickup_datetime NULLS FIRST) AS time_id
    FROM members
),
distances AS (
    SELECT DISTINCT dimension_set, trip_distance AS member_distance,
           dense_rank() OVER (PARTITION BY dimension_set ORDER BY trip_distance) AS distance_id
    FROM members
)
SELECT s.dimension_set,
       count(f.distance_id) AS fact_rows,
       count(f.distance_id) - count(f.time_id) AS null_time_keys,
       count(f.time_id) - count(t.time_id) AS orphan_time_keys,
       count(f.distance_id) - count(d.distance_id) AS orphan_distance_keys,
       count(*) FILTER (member_distance <> f.trip_distance) AS wrong_distances,
       (SELECT count(*) FROM times ANTI JOIN facts USING (time_id)
        WHERE times.dimension_set = s.dimension_set) AS unused_time_rows
FROM sets AS s
LEFT JOIN facts AS f ON true
LEFT JOIN times AS t ON t.dimension_set = s.dimension_set AND t.time_id = f.time_id
LEFT JOIN distances AS d ON d.dimension_set = s.dimension_set AND d.distance_id = f.distance_id
GROUP BY s.dimension_set
