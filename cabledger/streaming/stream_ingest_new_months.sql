SELECT date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month,
       count(*) AS table_rows, count(*) FILTER (reason IS NULL) AS fact_rows,
       round(coalesce(sum(total_amount) FILTER (reason IS NULL), 0), 2) AS total_revenue
FROM judged
WHERE is_clean AND source =
    CASE WHEN file_month IN (SELECT file_month FROM raw_trips) THEN 'raw' ELSE 'drifted' END
GROUP BY ALL
