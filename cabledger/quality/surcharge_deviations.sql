WITH levied AS (
    SELECT trip_month, vendor_id, charge, circumstances,
           try_cast(round(amount * 100) AS BIGINT) AS cents
    FROM (
        SELECT trip_month, vendor_id,
               unnest(['extra', 'mta_tax', 'improvement_surcharge', 'congestion_surcharge',
                       'airport_fee']) AS charge,
               unnest([extra, mta_tax, improvement_surcharge, congestion_surcharge, airport_fee])
                   AS amount,
               unnest([[strftime(pickup_datetime, '%a %H')], [ratecode_desc], [ratecode_desc],
                       [pu_borough, do_borough], [pu_location_id::VARCHAR]]) AS circumstances
        FROM trips
    )
    WHERE cents IS NOT NULL
),
usual AS (
    SELECT trip_month, charge, circumstances, cents AS usual_cents
    FROM levied
    GROUP BY trip_month, charge, circumstances, cents
    QUALIFY row_number() OVER (
        PARTITION BY trip_month, charge, circumstances ORDER BY count(*) DESC, cents) = 1
)
SELECT trip_month, vendor_id, charge, count(*) AS trips,
       count(*) FILTER (cents > usual_cents) AS overcharged_trips,
       sum(greatest(cents - usual_cents, 0))::BIGINT AS overcharged_cents,
       count(*) FILTER (cents < usual_cents) AS undercharged_trips,
       sum(greatest(usual_cents - cents, 0))::BIGINT AS undercharged_cents
FROM levied JOIN usual USING (trip_month, charge, circumstances)
GROUP BY ALL
