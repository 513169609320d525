-- DuckDB. The layers between delivered files and marts, on which the queries' statements build.
-- Scaling by (1 + 1e-12) before rounding lifts a half that a double holds a shade too low.
WITH delivered AS NOT MATERIALIZED (
    SELECT source, file_month, revision,
           try_cast(VendorID AS INTEGER) AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           passenger_count, trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
           PULocationID AS pu_location_id, DOLocationID AS do_location_id,
           try_cast(payment_type AS INTEGER) AS payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, Airport_fee AS airport_fee, district_fee
    FROM (
        SELECT 'raw' AS source, * FROM raw_trips
        UNION ALL BY NAME
        SELECT 'reissued' AS source, * FROM reissued_trips
        UNION ALL BY NAME
        SELECT 'redelivered' AS source, * FROM redelivered_trips
        UNION ALL BY NAME
        SELECT 'drifted' AS source, * REPLACE (
            CASE WHEN regexp_full_match(tolls_amount, ' *-?[0-9]+(\.[0-9]+)? *')
                 THEN try_cast(tolls_amount AS DOUBLE) END AS tolls_amount)
        FROM drifted_trips
    )
),
judged AS NOT MATERIALIZED (
    SELECT *,
           (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60
               AS trip_duration_minutes,
           CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS cost_per_mile,
           CASE
               WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL
                    OR (isnan(passenger_count) OR isnan(trip_distance)
                        OR isnan(fare_amount) OR isnan(total_amount)) IS NOT FALSE THEN 'incomplete'
               WHEN fare_amount < 0 OR total_amount < 0 THEN 'negative_amount'
               WHEN trip_distance NOT BETWEEN 0 AND 500 THEN 'distance'
               WHEN passenger_count <= 0 THEN 'passengers'
               WHEN strftime(pickup_datetime, '%Y-%m') <> file_month THEN 'wrong_month'
               WHEN trip_duration_minutes <= 0 OR trip_duration_minutes >= 480 THEN 'duration'
               WHEN trip_distance = 0 OR cost_per_mile >= 100 THEN 'cost_per_mile'
           END AS reason,
           coalesce(reason IN ('duration', 'cost_per_mile'), true) AS is_clean
    FROM delivered
),
landed AS NOT MATERIALIZED (
    SELECT * EXCLUDE (source, revision, district_fee) FROM judged WHERE source = 'raw'
),
clean AS NOT MATERIALIZED (
    SELECT * EXCLUDE (file_month, reason, is_clean) FROM landed WHERE is_clean
),
current_editions AS NOT MATERIALIZED (
    SELECT file_month, max(revision) AS revision
    FROM delivered WHERE source IN ('raw', 'reissued') GROUP BY file_month
),
current_clean AS NOT MATERIALIZED (
    SELECT j.* EXCLUDE (source, file_month, revision, district_fee, reason, is_clean)
    FROM judged j JOIN current_editions e
        ON j.file_month = e.file_month AND j.revision IS NOT DISTINCT FROM e.revision
    WHERE source IN ('raw', 'reissued') AND is_clean
),
-- Each edition in turn is held against the newest earlier one that got no warning.
screened AS NOT MATERIALIZED (
    WITH RECURSIVE editions AS MATERIALIZED (
        SELECT file_month, revision, count(*) AS rows_read, count(*) FILTER (is_clean) AS clean_rows,
               coalesce(sum(total_amount) FILTER (is_clean), 0) AS total_revenue,
               (day(last_day((file_month || '-01')::DATE))
                - count(DISTINCT pickup_datetime::DATE) FILTER (is_clean))::INTEGER AS empty_days,
               map_entries(histogram(vendor_id) FILTER (is_clean)) AS vendors,
               row_number() OVER (PARTITION BY file_month ORDER BY revision NULLS FIRST) AS turn
        FROM judged WHERE source <> 'drifted'
        GROUP BY file_month, revision
    ),
    verdicts (file_month, turn, previous_clean_rows, warning, sound_turn) AS (
        SELECT DISTINCT file_month, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, 0::BIGINT FROM editions
        UNION ALL
        SELECT own.file_month, own.turn, sound.clean_rows,
               CASE WHEN own.clean_rows * 2 < own.rows_read THEN 'mostly_rejected'
                    WHEN own.empty_days > 0 THEN 'days_missing'
                    WHEN NOT list_has_all(coalesce([v.key FOR v IN own.vendors], []),
                                          [v.key FOR v IN sound.vendors IF v.value >= 20])
                        THEN 'vendor_missing'
                    WHEN own.clean_rows * 10 < sound.clean_rows * 9 THEN 'shrunk' END AS fault,
               IF(fault IS NULL, own.turn, sound_turn)
        FROM verdicts last
        JOIN editions own ON own.file_month = last.file_month AND own.turn = last.turn + 1
        LEFT JOIN editions sound ON sound.file_month = last.file_month AND sound.turn = sound_turn
    )
    FROM editions JOIN verdicts USING (file_month, turn)
),
-- The trips table as different runs leave it.
stored AS NOT MATERIALIZED (
    SELECT 'first deliveries' AS state, * FROM clean
    UNION ALL SELECT 'current editions', * FROM current_clean
    UNION ALL SELECT 'as found', * FROM loaded_trips
    UNION ALL SELECT 'reloaded', * FROM clean
    UNION ALL SELECT 'reloaded', * FROM loaded_trips
        WHERE coalesce(strftime(pickup_datetime, '%Y-%m'), '')
              NOT IN (SELECT file_month FROM raw_trips)
),
facts AS NOT MATERIALIZED (
    SELECT t.*,
           $labels,
           origin.Borough AS pu_borough, origin.Zone AS pu_zone,
           destination.Borough AS do_borough, destination.Zone AS do_zone,
           date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month,
           round(tip_amount / nullif(greatest(fare_amount, 0), 0) * 100 * (1 + 1e-12), 2) + 0
               AS tip_pct
    FROM stored t
    LEFT JOIN taxi_zones origin ON origin.LocationID = pu_location_id
    LEFT JOIN taxi_zones destination ON destination.LocationID = do_location_id
    WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 480 AND cost_per_mile < 100
),
summaries AS NOT MATERIALIZED (
    SELECT state, trip_month, vendor_name, payment_type_desc, pu_borough,
           trip_count, total_passengers,
           round(COLUMNS('^avg_|^total_revenue') * (1 + 1e-12), 2) + 0
    FROM (
        SELECT state, trip_month, vendor_name, payment_type_desc, pu_borough,
               count(*) AS trip_count, sum(passenger_count) AS total_passengers,
               avg(trip_distance) AS avg_trip_distance_miles,
               avg(trip_duration_minutes) AS avg_trip_duration_minutes,
               avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
               avg(tip_pct) AS avg_tip_pct, avg(total_amount) AS avg_total_amount,
               sum(total_amount) AS total_revenue, avg(cost_per_mile) AS avg_cost_per_mile
        FROM facts GROUP BY ALL
    )
),
trips AS NOT MATERIALIZED (
    SELECT * EXCLUDE (state) FROM facts WHERE state = 'first deliveries'
),
summary AS NOT MATERIALIZED (
    SELECT * EXCLUDE (state) FROM summaries WHERE state = 'first deliveries'
),
routed AS NOT MATERIALIZED (
    SELECT * FROM trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
),
revised_lines AS NOT MATERIALIZED (
    SELECT line_no, fields[1]::BIGINT AS location_id, fields[2] AS borough, fields[3] AS zone_name
    FROM (
        SELECT line_no,
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS written,
               [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN written] AS fields
        FROM zone_csv_lines
        WHERE array_to_string(written, ',') = line_text
    )
    WHERE len(fields) = 3 AND regexp_full_match(fields[1], '[0-9]{1,18}')
),
revised_zones AS NOT MATERIALIZED (SELECT * EXCLUDE (line_no) FROM revised_lines)
