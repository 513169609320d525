SELECT file_month, revision, rows_read, clean_rows, empty_days, previous_clean_rows, warning
FROM screened
