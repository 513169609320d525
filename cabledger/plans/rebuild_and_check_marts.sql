WITH found AS (SELECT * FROM facts WHERE state = 'as found'),
totals AS (SELECT * FROM summaries WHERE state = 'as found')
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_yellow_trips', 'pickup_datetime', 'not_null',
        (SELECT count(*) FROM found WHERE pickup_datetime IS NULL)),
    ('stg_yellow_trips', 'dropoff_datetime', 'not_null',
        (SELECT count(*) FROM found WHERE dropoff_datetime IS NULL)),
    ('stg_yellow_trips', 'trip_distance', 'not_null',
        (SELECT count(*) FROM found WHERE trip_distance IS NULL)),
    ('stg_yellow_trips', 'fare_amount', 'not_null',
        (SELECT count(*) FROM found WHERE fare_amount IS NULL)),
    ('stg_yellow_trips', 'payment_type_desc', 'accepted_values',
        (SELECT count(*) FROM found
         WHERE payment_type_desc NOT IN ('Credit Card', 'Cash', 'No Charge', 'Dispute', 'Unknown'))),
    ('fct_trips', 'pickup_datetime', 'not_null',
        (SELECT count(*) FROM found WHERE pickup_datetime IS NULL)),
    ('fct_trips', 'trip_distance', 'not_null',
        (SELECT count(*) FROM found WHERE trip_distance IS NULL)),
    ('fct_trips', 'total_amount', 'not_null',
        (SELECT count(*) FROM found WHERE total_amount IS NULL)),
    ('agg_trips_monthly', 'trip_month', 'not_null',
        (SELECT count(*) FROM totals WHERE trip_month IS NULL)),
    ('agg_trips_monthly', 'trip_count', 'not_null',
        (SELECT count(*) FROM totals WHERE trip_count IS NULL))
) AS results (table_name, column_name, check_name, failures)
