SELECT LocationID AS location_id, Borough AS borough, Zone AS zone_name,
       count(*) FILTER (payment_type = 1) AS credit_card,
       count(*) FILTER (payment_type = 2) AS cash,
       count(*) FILTER (payment_type = 3) AS no_charge,
       count(*) FILTER (payment_type = 4) AS dispute,
       count(*) FILTER (payment_type_desc = 'Unknown') AS unknown_payment,
       count(pu_location_id) AS trips,
       cash / nullif(count(pu_location_id), 0) AS cash_share
FROM taxi_zones LEFT JOIN trips ON pu_location_id = LocationID
GROUP BY LocationID, Borough, Zone
