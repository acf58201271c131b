WITH days AS (
    SELECT pickup_date, count(*) AS trips FROM described WHERE pickup_date IS NOT NULL GROUP BY ALL
),
expectations AS (
    SELECT pickup_date + 7 * weeks::INT AS pickup_date, median(trips) AS usual_trips
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS weeks FROM days)
    GROUP BY ALL
    HAVING count(*) >= 3
),
judged AS (
    SELECT pickup_date, coalesce(trips, 0) AS trips, usual_trips,
           greatest(usual_trips * 0.25, sqrt(usual_trips) * 4) AS margin
    FROM expectations LEFT JOIN days USING (pickup_date)
    WHERE pickup_date < (SELECT max(modified_at)::DATE FROM trip_files)
)
SELECT pickup_date, trips, usual_trips,
       CASE WHEN trips < usual_trips - margin THEN 'low'
            WHEN trips > usual_trips + margin THEN 'high'
            ELSE 'usual' END AS volume
FROM judged
