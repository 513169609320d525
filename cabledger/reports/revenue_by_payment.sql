SELECT trip_month, payment_type_desc, total_revenue, avg_fare, avg_tip_pct
FROM summary ORDER BY trip_month, payment_type_desc
