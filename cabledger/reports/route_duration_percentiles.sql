SELECT pu_location_id, do_location_id, isodow(pickup_datetime) >= 6 AS is_weekend, count(*) AS trips,
       quantile_cont(trip_duration_minutes, 0.5) AS p50_minutes,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes,
       quantile_cont(trip_duration_minutes, 0.95) AS p95_minutes
FROM routed GROUP BY ALL
