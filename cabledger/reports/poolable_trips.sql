SELECT trip_month, pu_location_id, count(*) AS trips, count(*) FILTER (fits) AS poolable,
       coalesce(sum(trip_distance) FILTER (fits), 0) AS poolable_miles
FROM (
    SELECT *, passenger_count + min(passenger_count) OVER (
        PARTITION BY pu_location_id, do_location_id ORDER BY pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
        EXCLUDE CURRENT ROW
    ) <= 4 AS fits
    FROM routed
)
GROUP BY ALL
