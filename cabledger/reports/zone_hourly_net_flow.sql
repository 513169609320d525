SELECT location_id, hour_start,
       count(*) FILTER (change < 0) AS pickups, count(*) FILTER (change > 0) AS dropoffs,
       sum(change)::BIGINT AS net_flow,
       (sum(sum(change)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
           AS day_balance
FROM (
    SELECT pu_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start,
           -1 AS change
    FROM trips
    UNION ALL SELECT do_location_id, date_trunc('hour', dropoff_datetime), 1 FROM trips
)
WHERE location_id IS NOT NULL
GROUP BY location_id, hour_start
