SELECT (4 - bit_count(grouping(trip_month, vendor_name, payment_type_desc, pu_borough)))::INTEGER
           AS depth,
       trip_month, vendor_name, payment_type_desc, pu_borough,
       count(*) AS trip_count, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare
FROM trips
GROUP BY ROLLUP (trip_month, vendor_name, payment_type_desc, pu_borough)
HAVING count(*) > 0
