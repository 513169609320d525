WITH flows AS (
    SELECT trip_month, pu_borough, do_borough, count(*) AS trips,
           sum(passenger_count) AS passengers, sum(total_amount) AS revenue
    FROM trips GROUP BY ALL
)
SELECT f.*, f.trips / sum(f.trips) OVER (PARTITION BY f.trip_month, f.pu_borough) AS origin_share,
       coalesce(back.trips, 0) AS return_trips
FROM flows f LEFT JOIN flows back
    ON f.trip_month = back.trip_month
   AND f.pu_borough IS NOT DISTINCT FROM back.do_borough
   AND f.do_borough IS NOT DISTINCT FROM back.pu_borough
