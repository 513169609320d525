WITH binned AS (
    SELECT trip_month, unnest(['fare', 'distance', 'minutes']) AS measure,
           least(floor(unnest([fare_amount / 5, trip_distance, trip_duration_minutes / 5])), 20)
               AS bin
    FROM trips
),
shares AS (
    SELECT *, (coalesce(in_bin, 0) + 0.5) / (n + 10.5) AS share
    FROM (SELECT *, unnest(range(21)) AS bin
          FROM (SELECT trip_month, measure, count(*) AS n FROM binned GROUP BY ALL))
    LEFT JOIN (SELECT *, count(*) AS in_bin FROM binned GROUP BY ALL) USING (trip_month, measure, bin)
)
SELECT p.trip_month, p.measure, p.n AS trips, q.n AS previous_trips,
       sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares p JOIN shares q
    ON p.trip_month = q.trip_month + INTERVAL 1 MONTH AND p.measure = q.measure AND p.bin = q.bin
GROUP BY ALL
