SELECT trip_month, pu_borough, charge,
       coalesce(sum(value) FILTER (NOT isnan(value)), 0) AS amount,
       count(*) FILTER (value > 0 AND NOT isnan(value)) AS charged_trips,
       count(*) FILTER (value IS NULL OR isnan(value)) AS missing_trips,
       amount / nullif(sum(total_amount), 0) AS revenue_share
FROM trips UNPIVOT INCLUDE NULLS (value FOR charge IN (
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee
))
GROUP BY trip_month, pu_borough, charge
