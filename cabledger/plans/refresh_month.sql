SELECT trip_month, vendor_name, payment_type_desc, pu_borough, trip_count, total_revenue
FROM summaries
WHERE state = CASE WHEN trip_month = '2024-06-01' THEN 'first deliveries' ELSE 'as found' END
