SELECT date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month,
       count(*) AS table_rows, coalesce(sum(total_amount), 0) AS total_revenue
FROM (
    SELECT * FROM loaded_trips
    UNION ALL SELECT * FROM clean
    UNION ALL SELECT * FROM clean WHERE strftime(pickup_datetime, '%Y-%m') = '2024-01'
)
GROUP BY ALL
