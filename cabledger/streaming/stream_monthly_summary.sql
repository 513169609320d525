SELECT trip_month, vendor_name, payment_type_desc, pu_borough,
       trip_count, total_passengers, total_revenue, avg_fare
FROM summary
