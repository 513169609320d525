SELECT location_id, old.Borough AS borough_before, old.Zone AS zone_before,
       borough_after, zone_after,
       CASE WHEN entries > 1 THEN 'repeated'
            WHEN LocationID IS NULL THEN 'added'
            WHEN entries IS NULL THEN 'removed'
            WHEN borough_before IS DISTINCT FROM borough_after THEN 'moved'
            WHEN zone_before IS DISTINCT FROM zone_after THEN 'renamed' END AS change,
       (SELECT count(*) FROM trips WHERE pu_location_id = ids.location_id) AS pickups,
       (SELECT count(*) FROM trips WHERE do_location_id = ids.location_id) AS dropoffs,
       (SELECT coalesce(sum(total_amount), 0) FROM trips WHERE pu_location_id = ids.location_id)
           AS pickup_revenue
FROM (SELECT location_id FROM revised_zones UNION SELECT LocationID FROM taxi_zones) ids
LEFT JOIN taxi_zones old ON LocationID = location_id
LEFT JOIN (
    SELECT location_id, count(*) AS entries,
           min(borough) AS borough_after, min(zone_name) AS zone_after
    FROM revised_zones GROUP BY ALL
) USING (location_id)
WHERE change IS NOT NULL
