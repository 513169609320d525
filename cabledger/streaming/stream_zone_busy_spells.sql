WITH marked AS (
    SELECT *, pickup_datetime > lag(pickup_datetime) OVER (
        PARTITION BY pu_location_id ORDER BY pickup_datetime
    ) + INTERVAL 15 MINUTES AS opens
    FROM trips WHERE pu_location_id IS NOT NULL
)
SELECT pu_location_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) AS trips, sum(total_amount) AS revenue
FROM (
    SELECT *, sum(IF(opens, 1, 0)) OVER (PARTITION BY pu_location_id ORDER BY pickup_datetime)
                  AS spell
    FROM marked
)
GROUP BY pu_location_id, spell
HAVING count(*) >= 2
