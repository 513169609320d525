SELECT role, location_id, count(*) AS failures,
       min(file_month) AS first_file, max(file_month) AS last_file
FROM raw_trips UNPIVOT (location_id FOR role IN (PULocationID AS pickup, DOLocationID AS dropoff))
WHERE location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY ALL
