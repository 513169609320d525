WITH before AS (SELECT * EXCLUDE (state) FROM facts WHERE state = 'as found'),
after AS (SELECT * EXCLUDE (state) FROM facts WHERE state = 'reloaded')
SELECT date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month,
       count(*) FILTER (kind = 'table') AS table_rows,
       count(*) FILTER (kind = 'fact') AS fact_rows,
       round(coalesce(sum(total_amount) FILTER (kind = 'fact'), 0), 2) AS total_revenue,
       bool_or(kind = 'changed') AS rebuilt
FROM (
    SELECT 'table' AS kind, pickup_datetime, total_amount FROM stored WHERE state = 'reloaded'
    UNION ALL SELECT 'fact', pickup_datetime, total_amount FROM after
    UNION ALL SELECT 'changed', pickup_datetime, NULL FROM (FROM before EXCEPT ALL FROM after)
    UNION ALL SELECT 'changed', pickup_datetime, NULL FROM (FROM after EXCEPT ALL FROM before)
)
GROUP BY ALL
HAVING table_rows > 0
