WITH old AS (SELECT LocationID AS location_id, Borough AS borough, Zone AS zone_name FROM taxi_zones),
new AS (
    SELECT location_id, borough, zone_name FROM revised_lines
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no DESC) = 1
),
versions AS (
    SELECT *, NULL::TIMESTAMP AS valid_from, NULL::TIMESTAMP AS valid_to
    FROM (FROM old INTERSECT FROM new)
    UNION ALL SELECT *, NULL, TIMESTAMP '2024-07-01' FROM (FROM old EXCEPT FROM new)
    UNION ALL SELECT *, TIMESTAMP '2024-07-01', NULL FROM (FROM new EXCEPT FROM old)
),
ends AS (
    SELECT pu_location_id AS id, pickup_datetime AS instant, total_amount FROM trips
    UNION ALL SELECT do_location_id, dropoff_datetime, NULL FROM trips
)
SELECT location_id, valid_from, valid_to, borough, zone_name,
       count(total_amount) AS pickups, count(id) - count(total_amount) AS dropoffs,
       coalesce(sum(total_amount), 0) AS revenue
FROM versions
LEFT JOIN ends ON id = location_id
    AND coalesce(instant >= valid_from, true) AND coalesce(instant < valid_to, true)
GROUP BY ALL
