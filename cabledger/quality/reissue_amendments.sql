WITH changes AS (
    SELECT * EXCLUDE (source, revision, district_fee), sum(IF(source = 'raw', -1, 1)) AS gained
    FROM delivered d SEMI JOIN current_editions e
        ON d.file_month = e.file_month AND e.revision IS NOT NULL
       AND (source = 'raw' OR (source = 'reissued' AND d.revision = e.revision))
    GROUP BY ALL
    HAVING gained <> 0
),
rides AS (
    SELECT file_month, sum(gained) AS gained_rows,
           sum(gained * try_cast(round(total_amount * 100) AS BIGINT)) AS cents,
           CASE WHEN max(gained) < 0 THEN 'withdrawn' WHEN min(gained) > 0 THEN 'added'
                ELSE 'amended' END AS change,
           concat_ws(',',
               IF(count(DISTINCT [passenger_count]) > 1, 'passenger_count', NULL),
               IF(count(DISTINCT [trip_distance]) > 1, 'trip_distance', NULL),
               IF(count(DISTINCT [ratecode_id]) > 1, 'ratecode_id', NULL),
               IF(count(DISTINCT [store_and_fwd_flag]) > 1, 'store_and_fwd_flag', NULL),
               IF(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
               IF(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
               IF(count(DISTINCT [extra]) > 1, 'extra', NULL),
               IF(count(DISTINCT [mta_tax]) > 1, 'mta_tax', NULL),
               IF(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
               IF(count(DISTINCT [tolls_amount]) > 1, 'tolls_amount', NULL),
               IF(count(DISTINCT [improvement_surcharge]) > 1, 'improvement_surcharge', NULL),
               IF(count(DISTINCT [total_amount]) > 1, 'total_amount', NULL),
               IF(count(DISTINCT [congestion_surcharge]) > 1, 'congestion_surcharge', NULL),
               IF(count(DISTINCT [airport_fee]) > 1, 'airport_fee', NULL)) AS differing
    FROM changes
    GROUP BY file_month, vendor_id, pickup_datetime, dropoff_datetime,
             pu_location_id, do_location_id
)
SELECT file_month, change, IF(change = 'amended', differing, NULL) AS amended_columns,
       count(*) AS trips, sum(gained_rows)::BIGINT AS rows_gained,
       coalesce(sum(cents), 0)::BIGINT AS cents_gained
FROM rides
GROUP BY ALL
