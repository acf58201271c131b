SELECT CASE WHEN pickup_date IS NOT NULL
            THEN row_number() OVER (ORDER BY pickup_date NULLS LAST) END::INT AS date_id,
       pickup_date,
       count(*) AS trips,
       min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup
FROM accepted
GROUP BY pickup_date
