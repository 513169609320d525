SELECT trip_month, vendor_name, payment_type_desc, pu_borough, trip_count, total_revenue,
       strftime(trip_month, '%Y-%m') IN (SELECT file_month FROM reissued_trips) AS rebuilt
FROM summaries WHERE state = 'current editions'
