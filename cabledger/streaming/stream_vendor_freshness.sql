SELECT vendor_id, count(*) AS trips, max(pickup_datetime) AS last_pickup,
       (floor(epoch(max(max(pickup_datetime)) OVER ())) - floor(epoch(last_pickup)))::BIGINT
           AS seconds_behind,
       seconds_behind > 6 * 3600 AS is_silent
FROM clean WHERE vendor_id IS NOT NULL
GROUP BY vendor_id
