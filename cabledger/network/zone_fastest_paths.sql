WITH RECURSIVE links AS MATERIALIZED (
    SELECT pu_location_id AS origin, do_location_id AS destination,
           quantile_disc(round(trip_duration_minutes * 60)::BIGINT, 0.5) AS seconds
    FROM trips
    WHERE pu_location_id <> do_location_id
      AND pu_location_id IN (SELECT LocationID FROM taxi_zones)
      AND do_location_id IN (SELECT LocationID FROM taxi_zones)
    GROUP BY ALL
    HAVING count(*) >= 3
),
-- Each step adds one leg, and replaces a known path only with a strictly faster one.
paths (origin, destination, seconds, legs) USING KEY (origin, destination) AS (
    SELECT origin, destination, seconds, 1 FROM links
    UNION ALL
    SELECT path.origin, link.destination, min(path.seconds + link.seconds), min(path.legs) + 1
    FROM paths path
    JOIN links link ON link.origin = path.destination AND link.destination <> path.origin
    LEFT JOIN recurring.paths known
        ON known.origin = path.origin AND known.destination = link.destination
    WHERE known.seconds IS NULL OR path.seconds + link.seconds < known.seconds
    GROUP BY path.origin, link.destination
)
SELECT origin AS from_location_id, destination AS to_location_id, paths.seconds AS path_seconds,
       legs, links.seconds AS direct_seconds
FROM paths LEFT JOIN links USING (origin, destination)
