SELECT trip_month, ratecode_desc, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_month) AS trip_share,
       sum(total_amount) AS revenue, sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
       avg(trip_duration_minutes) AS avg_minutes,
       count(*) FILTER (store_and_fwd_flag = 'Y') AS forwarded_trips
FROM trips GROUP BY trip_month, ratecode_desc
