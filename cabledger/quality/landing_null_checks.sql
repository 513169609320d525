SELECT file_month, column_name, count(*) - count(value) AS failures,
       count(*) FILTER (column_name <> 'store_and_fwd_flag' AND value LIKE '%nan') AS nan_rows,
       column_name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
                       'trip_distance', 'fare_amount', 'total_amount') AS is_required,
       failures = 0 AS passed
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
GROUP BY file_month, column_name
