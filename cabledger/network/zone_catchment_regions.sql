WITH RECURSIVE ties AS (
    SELECT pu_location_id AS zone, do_location_id AS main_destination
    FROM trips
    WHERE pu_location_id <> do_location_id
      AND pu_location_id IN (SELECT LocationID FROM taxi_zones)
      AND do_location_id IN (SELECT LocationID FROM taxi_zones)
    GROUP BY pu_location_id, do_location_id
    QUALIFY row_number() OVER (PARTITION BY pu_location_id ORDER BY count(*) DESC, do_location_id) = 1
),
neighbours (zone, neighbour) AS (
    SELECT zone, main_destination FROM ties UNION SELECT main_destination, zone FROM ties
),
reached (location_id, zone) AS (
    SELECT LocationID, LocationID FROM taxi_zones
    UNION SELECT location_id, neighbour FROM reached JOIN neighbours USING (zone)
)
SELECT location_id, main_destination, min(reached.zone) AS region_id, count(*) AS region_zones
FROM reached LEFT JOIN ties ON ties.zone = location_id
GROUP BY ALL
