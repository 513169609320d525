SELECT file_month, count(*) AS rows_read, count(*) FILTER (is_clean) AS rows_kept,
       count(*) FILTER (NOT is_clean) AS rows_removed
FROM landed GROUP BY ALL
