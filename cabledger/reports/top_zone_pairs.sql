SELECT pu_zone, do_zone, count(*) AS trips, round(avg(total_amount) * (1 + 1e-12), 2) AS avg_total
FROM trips GROUP BY ALL ORDER BY count(*) DESC, pu_zone, do_zone LIMIT 20
