SELECT date_trunc('month', pickup_datetime)::TIMESTAMP AS month, count(*) AS trips
FROM clean GROUP BY ALL ORDER BY month
