SELECT pu_borough, count(*) AS trips,
       round(avg(fare_amount) * (1 + 1e-12), 2) AS avg_fare,
       round(avg(tip_pct) * (1 + 1e-12), 2) + 0 AS avg_tip_pct
FROM trips GROUP BY ALL ORDER BY count(*) DESC, pu_borough
