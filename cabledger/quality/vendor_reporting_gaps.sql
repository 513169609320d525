WITH gaps AS (
    SELECT vendor_id, gap_start,
           lead(gap_start) OVER (PARTITION BY vendor_id ORDER BY gap_start) AS gap_end,
           date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (SELECT DISTINCT vendor_id, date_trunc('second', pickup_datetime) AS gap_start FROM clean)
    WHERE vendor_id IS NOT NULL
)
SELECT vendor_id,
       (row_number() OVER (PARTITION BY vendor_id ORDER BY gap_seconds DESC, gap_start))::INTEGER
           AS gap_rank,
       gap_start, gap_end, gap_seconds
FROM gaps WHERE gap_end IS NOT NULL
QUALIFY gap_rank <= 10
