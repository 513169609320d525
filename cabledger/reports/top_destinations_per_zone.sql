SELECT trip_month, pu_location_id,
       (row_number() OVER (origin ORDER BY count(*) DESC, do_location_id))::INTEGER
           AS destination_rank,
       do_location_id, do_zone, count(*) AS trips,
       count(*) / sum(count(*)) OVER origin AS trip_share
FROM routed
GROUP BY trip_month, pu_location_id, do_location_id, do_zone
WINDOW origin AS (PARTITION BY trip_month, pu_location_id)
QUALIFY destination_rank <= 3
