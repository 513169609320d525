WITH months AS (
    SELECT pu_borough, trip_month, count(*) AS n, sum(total_amount) AS amount FROM trips GROUP BY ALL
),
grid AS (
    SELECT DISTINCT pu_borough, unnest(generate_series(
        (SELECT min(trip_month) FROM months), (SELECT max(trip_month) FROM months), INTERVAL 1 MONTH
    )) AS trip_month
    FROM months
),
filled AS (
    SELECT g.*, coalesce(n, 0) AS trips, coalesce(amount, 0) AS revenue
    FROM grid g LEFT JOIN months m
        ON g.pu_borough IS NOT DISTINCT FROM m.pu_borough AND g.trip_month = m.trip_month
)
SELECT *, trips / nullif(lag(trips) OVER history, 0) AS trips_ratio,
       revenue / nullif(lag(revenue) OVER history, 0) AS revenue_ratio,
       sum(revenue) OVER (PARTITION BY pu_borough, year(trip_month) ORDER BY trip_month)
           AS revenue_to_date
FROM filled
WINDOW history AS (PARTITION BY pu_borough ORDER BY trip_month)
