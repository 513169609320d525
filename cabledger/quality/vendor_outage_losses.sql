WITH reported AS (
    SELECT vendor_id, pickup_datetime::DATE AS pickup_date, total_amount
    FROM clean WHERE vendor_id IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
               AS pickup_date,
           list(DISTINCT vendor_id) AS vendors
    FROM reported
),
days AS (
    SELECT vendor_id, pickup_date, count(total_amount) AS trips, sum(total_amount) AS revenue,
           sum(count(total_amount)) OVER (PARTITION BY pickup_date) - trips AS other_trips,
           count_if(count(total_amount) > 0) OVER (PARTITION BY vendor_id ORDER BY pickup_date)
               AS days_reported
    FROM (SELECT pickup_date, unnest(vendors) AS vendor_id FROM calendar)
    LEFT JOIN reported USING (vendor_id, pickup_date)
    GROUP BY vendor_id, pickup_date
)
SELECT vendor_id, pickup_date, trips,
       least(other_trips * median(nullif(trips, 0) / nullif(other_trips, 0)) OVER nearby,
             median(nullif(trips, 0)) OVER nearby) AS expected_trips,
       expected_trips - trips AS missing_trips,
       missing_trips * sum(revenue) OVER nearby / sum(trips) OVER nearby AS missing_revenue
FROM days
WINDOW nearby AS (
    PARTITION BY vendor_id ORDER BY days_reported RANGE BETWEEN 45 PRECEDING AND 45 FOLLOWING)
QUALIFY trips < expected_trips / 2 AND missing_trips > 3 * sqrt(expected_trips)
    AND pickup_date >= date_trunc(
        'month', min(pickup_date) FILTER (trips > 0) OVER (PARTITION BY vendor_id))
