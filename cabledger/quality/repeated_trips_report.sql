SELECT file_month, vendor_id, sum(copies)::BIGINT AS clean_rows, count(*) AS distinct_rows,
       count(*) FILTER (copies > 1) AS repeated_rows, max(copies) AS max_copies,
       sum((copies - 1) * total_amount) AS surplus_revenue
FROM (SELECT *, count(*) AS copies FROM landed WHERE is_clean GROUP BY ALL)
GROUP BY ALL
