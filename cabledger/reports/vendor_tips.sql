SELECT vendor_name, round(avg(avg_tip_pct) * (1 + 1e-12), 2) + 0 AS avg_tip_pct,
       sum(total_revenue) AS total_revenue
FROM summary GROUP BY ALL ORDER BY avg_tip_pct DESC, vendor_name
