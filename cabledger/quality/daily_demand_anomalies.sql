WITH counted AS (
    SELECT pu_borough AS borough, pickup_datetime::DATE AS day, count(*) AS n FROM trips GROUP BY ALL
),
grid AS (
    SELECT pu_borough, unnest(generate_series(
        (SELECT min(day) FROM counted), (SELECT max(day) FROM counted), INTERVAL 1 DAY
    ))::DATE AS pickup_date
    FROM (SELECT DISTINCT borough AS pu_borough FROM counted)
),
compared AS (
    SELECT grid.*, coalesce(n, 0) AS trips, median(coalesce(n, 0)) OVER recent AS baseline
    FROM grid LEFT JOIN counted ON pu_borough IS NOT DISTINCT FROM borough AND pickup_date = day
    WINDOW recent AS (PARTITION BY pu_borough, isodow(pickup_date) ORDER BY pickup_date
                      ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 4
)
SELECT *, CASE WHEN trips > baseline THEN 'spike' ELSE 'drop' END AS direction
FROM compared
WHERE abs(trips - baseline) > baseline / 2 AND abs(trips - baseline) > 3 * sqrt(baseline + 1)
