WITH different_rows AS (
    SELECT * EXCLUDE (file_month, reason, is_clean), count(*) AS copies,
           round(abs(total_amount) * 100)::BIGINT AS cents
    FROM landed WHERE reason IS NULL OR total_amount < 0
    GROUP BY ALL
),
charges AS (
    SELECT *, row_number() OVER (same ORDER BY total_amount DESC)
                  <= count(*) FILTER (total_amount < 0) OVER same AS is_reversed
    FROM different_rows
    WINDOW same AS (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime,
                                 pu_location_id, do_location_id, cents)
    QUALIFY total_amount >= 0
)
SELECT date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month,
       sum(copies)::BIGINT AS mart_trips, sum(copies * cents)::BIGINT AS mart_cents,
       sum(copies - 1)::BIGINT AS repeated_trips,
       sum((copies - 1) * cents)::BIGINT AS repeated_cents,
       count(*) FILTER (is_reversed) AS reversed_trips,
       sum(IF(is_reversed, cents, 0))::BIGINT AS reversed_cents,
       count(*) FILTER (NOT is_reversed) AS net_trips,
       sum(IF(is_reversed, 0, cents))::BIGINT AS net_cents
FROM charges
GROUP BY ALL
