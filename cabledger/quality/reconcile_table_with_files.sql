SELECT pickup_datetime::DATE AS pickup_date,
       count(*) FILTER (in_file) AS file_rows, count(*) FILTER (NOT in_file) AS table_rows,
       coalesce(sum(cents) FILTER (in_file), 0)::BIGINT AS file_cents,
       coalesce(sum(cents) FILTER (NOT in_file), 0)::BIGINT AS table_cents,
       CASE WHEN table_rows = 0 THEN 'not_loaded' WHEN file_rows = 0 THEN 'no_file'
            ELSE 'differs' END AS finding
FROM (
    SELECT *, state = 'first deliveries' AS in_file,
           try_cast(round(total_amount * 100) AS BIGINT) AS cents
    FROM stored WHERE state IN ('first deliveries', 'as found')
)
GROUP BY pickup_date
HAVING file_rows <> table_rows OR file_cents <> table_cents
