SELECT file_month, vendor_id, count(*) AS rows_read, count(*) FILTER (NOT is_clean) AS rows_removed,
       rows_removed / rows_read AS removed_share,
       rows_read >= 20 AND 5 * rows_removed > rows_read AS alert
FROM landed GROUP BY file_month, vendor_id
