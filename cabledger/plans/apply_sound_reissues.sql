SELECT file_month, revision, clean_rows AS table_rows, total_revenue
FROM screened
WHERE revision IS NULL OR warning IS NULL
QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY revision DESC NULLS LAST) = 1
