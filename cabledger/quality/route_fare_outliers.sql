WITH fares AS (
    SELECT pu_location_id, do_location_id, pickup_datetime, vendor_id, trip_distance,
           round(fare_amount * 100)::BIGINT AS fare_cents
    FROM routed
),
routes AS (
    SELECT pu_location_id, do_location_id,
           list_sort(list(fare_cents))[ceil(count(*) / 4)::BIGINT] AS q1_cents,
           list_sort(list(fare_cents))[ceil(3 * count(*) / 4)::BIGINT] AS q3_cents,
           count(*) AS route_trips
    FROM fares GROUP BY ALL
)
SELECT * FROM fares JOIN routes USING (pu_location_id, do_location_id)
WHERE route_trips >= 10 AND fare_cents > q3_cents + 3 * (q3_cents - q1_cents)
