SELECT trip_month, pu_borough,
       count(*) FILTER (side = 'before') AS trips_before,
       count(*) FILTER (side = 'after') AS trips_after,
       coalesce(sum(total_amount) FILTER (side = 'before'), 0) AS revenue_before,
       coalesce(sum(total_amount) FILTER (side = 'after'), 0) AS revenue_after
FROM (
    SELECT 'before' AS side, trip_month, pu_borough, total_amount FROM trips
    UNION ALL
    SELECT 'after', trip_month, origin.borough, total_amount
    FROM trips
    LEFT JOIN revised_zones origin ON origin.location_id = pu_location_id
    LEFT JOIN revised_zones destination ON destination.location_id = do_location_id
)
GROUP BY ALL
