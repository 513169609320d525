SELECT *, (sum(trips) OVER one_week)::BIGINT AS trips_7d, sum(revenue) OVER one_week AS revenue_7d,
       (sum(trips) OVER four_weeks)::BIGINT AS trips_28d, sum(revenue) OVER four_weeks AS revenue_28d
FROM (
    SELECT pu_location_id, pickup_datetime::DATE AS pickup_date,
           count(*) AS trips, sum(total_amount) AS revenue
    FROM trips GROUP BY ALL
)
WINDOW one_week AS (PARTITION BY pu_location_id ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY pu_location_id ORDER BY pickup_date
                      RANGE INTERVAL 27 DAYS PRECEDING)
