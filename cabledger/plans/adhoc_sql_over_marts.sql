SELECT Borough AS pu_borough, count(*) AS table_rows,
       count(*) FILTER (reason IS NULL) AS staged_rows,
       staged_rows AS fact_rows, staged_rows AS summarised_trips
FROM landed LEFT JOIN taxi_zones ON LocationID = pu_location_id
WHERE is_clean
GROUP BY Borough
