SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       VendorID AS vendor_id, DOLocationID AS do_location_id, PULocationID AS pu_location_id,
       Passenger_Count AS passenger_count, Trip_Distance AS trip_distance,
       RatecodeID AS ratecode_id, store_and_fwd_flag, payment_type, total_amount, fare_amount,
       EXTRA AS extra, mta_tax, tip_amount, improvement_surcharge, airport_fee, district_fee,
       tolls_amount, meter_note,
       (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60
           AS trip_duration_minutes,
       fare_amount / nullif(Trip_Distance, 0) AS cost_per_mile,
       year(pickup_datetime)::INTEGER AS year, month(pickup_datetime)::INTEGER AS month
FROM drifted_trips
WHERE strftime(pickup_datetime, '%Y-%m') = file_month AND dropoff_datetime IS NOT NULL
  AND Passenger_Count > 0 AND Trip_Distance BETWEEN 0 AND 500
  AND fare_amount >= 0 AND NOT isnan(fare_amount) AND total_amount >= 0 AND NOT isnan(total_amount)
