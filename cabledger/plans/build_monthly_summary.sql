SELECT * FROM summary ORDER BY trip_month, vendor_name, payment_type_desc, pu_borough
