WITH by_hour AS (
    SELECT pu_borough, do_borough, pu_location_id, do_location_id, trip_month, total_amount,
           date_trunc('hour', pickup_datetime) AS hour_start,
           date_trunc('day', pickup_datetime)::TIMESTAMP AS day_start,
           count(*) OVER (PARTITION BY hour_start, pu_location_id, do_location_id) >= 5 AS hourly
    FROM trips
),
by_day AS (
    SELECT *, count(*) OVER (PARTITION BY hourly, day_start, pu_location_id, do_location_id) >= 5
                  AS has_zones
    FROM by_hour
),
by_borough AS (
    SELECT *, count(*) OVER (PARTITION BY has_zones, day_start, pu_borough, do_borough) >= 5
                  AS has_boroughs
    FROM by_day
)
SELECT CASE WHEN hourly THEN 'zones by hour' WHEN has_zones THEN 'zones by day'
            WHEN has_boroughs THEN 'boroughs by day' ELSE 'city by month' END AS detail,
       CASE WHEN hourly THEN hour_start WHEN has_boroughs THEN day_start ELSE trip_month END
           AS period_start,
       IF(has_boroughs, pu_borough, NULL) AS pu_borough,
       IF(has_boroughs, do_borough, NULL) AS do_borough,
       IF(has_zones, pu_location_id, NULL) AS pu_location_id,
       IF(has_zones, do_location_id, NULL) AS do_location_id,
       count(*) AS trips, sum(total_amount) AS revenue
FROM by_borough
GROUP BY ALL
