SELECT window_start, pu_location_id, count(*) AS trips,
       sum(passenger_count) AS passengers, sum(total_amount) AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, pickup_datetime) - to_minutes(unnest([0, 30]))
                  AS window_start
    FROM trips
)
GROUP BY ALL
