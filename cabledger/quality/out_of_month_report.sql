SELECT file_month, date_trunc('month', pickup_datetime)::TIMESTAMP AS pickup_month,
       date_diff('month', pickup_datetime, strptime(file_month, '%Y-%m'))::INTEGER AS months_late,
       count(*) AS stray_rows, count(*) FILTER (reason = 'wrong_month') AS otherwise_clean,
       coalesce(sum(total_amount) FILTER (reason = 'wrong_month'), 0) AS lost_revenue
FROM landed WHERE strftime(pickup_datetime, '%Y-%m') <> file_month
GROUP BY ALL
