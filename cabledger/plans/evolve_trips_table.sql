SELECT date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month,
       count(*) AS table_rows, sum(passenger_count) AS total_passengers,
       sum(congestion_surcharge) FILTER (NOT isnan(congestion_surcharge)) AS congestion_total,
       sum(district_fee) FILTER (NOT isnan(district_fee)) AS district_total
FROM judged
WHERE is_clean AND source =
    CASE WHEN file_month IN (SELECT file_month FROM drifted_trips) THEN 'drifted' ELSE 'raw' END
GROUP BY ALL
