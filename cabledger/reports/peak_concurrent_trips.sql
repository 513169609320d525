WITH levels AS (
    SELECT instant, (sum(sum(change)) OVER (ORDER BY instant))::BIGINT AS under_way
    FROM (
        SELECT pickup_datetime AS instant, 1 AS change FROM trips
        UNION ALL SELECT dropoff_datetime, -1 FROM trips
        UNION ALL SELECT dropoff_datetime::DATE::TIMESTAMP, 0 FROM trips
    )
    GROUP BY instant
)
SELECT instant::DATE AS service_date, under_way AS peak_trips, instant AS peak_at
FROM levels WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY under_way DESC, instant) = 1
