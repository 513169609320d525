WITH gaps AS (
    SELECT file_month, vendor_id, coalesce(list_sum([
        round(amount * 100) FOR amount IN [
            total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount,
            -improvement_surcharge, -congestion_surcharge, -airport_fee
        ] IF isfinite(amount)
    ]), 0)::BIGINT AS gap_cents
    FROM landed WHERE is_clean
)
SELECT file_month, vendor_id, gap_cents, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month, vendor_id) AS trip_share
FROM gaps GROUP BY file_month, vendor_id, gap_cents
QUALIFY gap_cents <> 0
