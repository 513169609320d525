WITH free AS (
    SELECT pu_location_id, do_location_id,
           list_sort(list(trip_duration_minutes / trip_distance))[ceil(count(*) / 10)::BIGINT] AS pace
    FROM routed GROUP BY ALL
)
SELECT pu_borough, hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trips,
       60 * sum(trip_distance) / sum(trip_duration_minutes) AS speed_mph,
       sum(trip_duration_minutes) / sum(trip_distance * pace) AS congestion_index
FROM routed JOIN free USING (pu_location_id, do_location_id)
GROUP BY ALL
