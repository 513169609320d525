WITH seconds AS (
    SELECT *, floor(epoch(pickup_datetime))::BIGINT AS pickup,
           floor(epoch(dropoff_datetime))::BIGINT AS dropoff
    FROM trips
),
waits AS (
    SELECT d.do_location_id AS location_id, hour(d.dropoff_datetime)::INTEGER AS dropoff_hour,
           CASE WHEN p.pickup - d.dropoff <= 3600 THEN p.pickup - d.dropoff END AS wait
    FROM seconds d ASOF LEFT JOIN seconds p
        ON d.do_location_id = p.pu_location_id AND d.dropoff < p.pickup
    WHERE d.do_location_id IS NOT NULL
)
SELECT location_id, dropoff_hour, count(*) AS dropoffs, count(wait) AS matched_dropoffs,
       avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM waits GROUP BY ALL
