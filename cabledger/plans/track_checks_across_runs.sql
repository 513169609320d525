WITH runs AS (SELECT DISTINCT file_month AS run_month FROM raw_trips),
after_run AS MATERIALIZED (
    SELECT run_month, facts.*
    FROM runs, facts
    WHERE state = IF(strftime(trip_month, '%Y-%m') <= run_month, 'reloaded', 'as found')
),
summarised AS (
    SELECT DISTINCT run_month, trip_month, vendor_name, payment_type_desc, pu_borough FROM after_run
),
checks (table_name, column_name, check_name) AS (VALUES
    ('stg_yellow_trips', 'pickup_datetime', 'not_null'),
    ('stg_yellow_trips', 'dropoff_datetime', 'not_null'),
    ('stg_yellow_trips', 'trip_distance', 'not_null'),
    ('stg_yellow_trips', 'fare_amount', 'not_null'),
    ('stg_yellow_trips', 'payment_type_desc', 'accepted_values'),
    ('fct_trips', 'pickup_datetime', 'not_null'),
    ('fct_trips', 'trip_distance', 'not_null'),
    ('fct_trips', 'total_amount', 'not_null'),
    ('agg_trips_monthly', 'trip_month', 'not_null'),
    ('agg_trips_monthly', 'trip_count', 'not_null')
),
checked AS (
    SELECT run_month, trip_month, unnest(['stg_yellow_trips', 'fct_trips']) AS table_name,
           [IF(pickup_datetime IS NULL, 'pickup_datetime', ''),
            IF(dropoff_datetime IS NULL, 'dropoff_datetime', ''),
            IF(trip_distance IS NULL, 'trip_distance', ''),
            IF(fare_amount IS NULL, 'fare_amount', ''),
            IF(total_amount IS NULL, 'total_amount', ''),
            IF(payment_type_desc IN ('Credit Card', 'Cash', 'No Charge', 'Dispute', 'Unknown'),
               '', 'payment_type_desc')] AS offences
    FROM after_run
    UNION ALL
    SELECT run_month, trip_month, 'agg_trips_monthly', [IF(trip_month IS NULL, 'trip_month', '')]
    FROM summarised
)
SELECT run_month, table_name, column_name, check_name, count(offences) AS checked_rows,
       count(*) FILTER (list_contains(offences, column_name)) AS failures,
       count(DISTINCT [trip_month]) FILTER (list_contains(offences, column_name)) AS failing_months,
       failures = 0 AS passed
FROM (FROM runs, checks) LEFT JOIN checked USING (run_month, table_name)
GROUP BY run_month, table_name, column_name, check_name
