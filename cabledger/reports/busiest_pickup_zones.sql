SELECT pu_borough, pu_zone, count(*) AS trips, round(avg(fare_amount) * (1 + 1e-12), 2) AS avg_fare
FROM trips GROUP BY ALL ORDER BY count(*) DESC, pu_borough, pu_zone LIMIT 20
