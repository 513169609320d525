WITH strays AS (
    SELECT * EXCLUDE (file_month, reason, is_clean) FROM landed
    WHERE reason = 'wrong_month'
      AND strftime(pickup_datetime, '%Y-%m') IN (SELECT file_month FROM raw_trips)
)
SELECT date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month,
       count(*) FILTER (kind = 'held') AS rows_before,
       count(*) FILTER (kind = 'stray') AS stray_rows,
       count(*) FILTER (kind = 'new') AS inserted_rows,
       coalesce(sum(total_amount) FILTER (kind = 'new'), 0) AS inserted_revenue,
       count(*) FILTER (kind <> 'stray') AS rows_after
FROM (
    SELECT 'held' AS kind, * FROM clean
    UNION ALL SELECT 'stray', * FROM strays
    UNION ALL SELECT 'new', * FROM (SELECT * FROM strays EXCEPT SELECT * FROM clean)
)
GROUP BY ALL
