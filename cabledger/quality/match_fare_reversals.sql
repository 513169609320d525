SELECT vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       abs(cents) AS amount_cents,
       count(*) FILTER (cents < 0) AS reversals, count(*) FILTER (cents > 0) AS charges,
       least(reversals, charges) AS cancelled,
       min(file_month) FILTER (cents < 0) AS reversal_file,
       min(file_month) FILTER (cents > 0) AS charge_file
FROM (SELECT *, try_cast(round(total_amount * 100) AS BIGINT) AS cents FROM landed)
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, amount_cents
HAVING reversals > 0
