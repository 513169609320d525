SELECT file_month, column_name, count(value) AS value_count,
       count(DISTINCT value) AS distinct_values, count(*) FILTER (value < 0) AS negative_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value
FROM (
    SELECT file_month, column_name, CASE WHEN isfinite(number) THEN number END AS value
    FROM raw_trips UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
    ))
)
GROUP BY ALL
