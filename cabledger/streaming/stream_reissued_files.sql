SELECT file_month, revision, count(pickup_datetime) AS table_rows,
       coalesce(sum(total_amount), 0) AS total_revenue
FROM current_editions LEFT JOIN current_clean ON strftime(pickup_datetime, '%Y-%m') = file_month
GROUP BY ALL
