WITH days AS (
    SELECT unnest(generate_series(
        min(pickup_datetime)::DATE, max(pickup_datetime)::DATE, INTERVAL 1 DAY
    )) AS day
    FROM trips
),
grid AS (
    SELECT pu_borough, (slot // 24 + 1)::INTEGER AS pickup_weekday,
           (slot % 24)::INTEGER AS pickup_hour
    FROM (SELECT pu_borough, unnest(range(168)) AS slot FROM (SELECT DISTINCT pu_borough FROM trips))
),
hours AS (
    SELECT pu_borough AS borough, isodow(pickup_datetime) AS weekday, hour(pickup_datetime) AS hour,
           count(*) AS n, avg(passenger_count) AS avg_passengers, avg(fare_amount) AS avg_fare
    FROM trips GROUP BY ALL
)
SELECT grid.*, coalesce(n, 0) AS trips,
       coalesce(n, 0) / nullif((SELECT count(*) FROM days WHERE isodow(day) = pickup_weekday), 0)
           AS trips_per_day,
       avg_passengers, avg_fare
FROM grid LEFT JOIN hours
    ON pu_borough IS NOT DISTINCT FROM borough AND pickup_weekday = weekday AND pickup_hour = hour
