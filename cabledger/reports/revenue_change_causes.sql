WITH routes AS (
    SELECT trip_month, pu_borough, [pu_location_id, do_location_id] AS route,
           count(*) AS trips, avg(total_amount) AS price
    FROM trips GROUP BY ALL
),
boroughs AS (
    SELECT trip_month, pu_borough, count(*) AS trips, fsum(total_amount) AS revenue
    FROM trips GROUP BY ALL
),
prices AS (
    SELECT this.trip_month, this.pu_borough,
           fsum(this.trips * (this.price - prior.price)) AS effect
    FROM routes this JOIN routes prior
        ON this.route = prior.route AND this.trip_month = prior.trip_month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT this.trip_month, this.pu_borough, prior.revenue AS previous_revenue, this.revenue,
       (this.trips - prior.trips) * prior.revenue / prior.trips AS volume_effect,
       coalesce(effect, 0) AS price_effect,
       this.revenue - prior.revenue - volume_effect - price_effect AS mix_effect
FROM boroughs this
JOIN boroughs prior ON this.pu_borough IS NOT DISTINCT FROM prior.pu_borough
                   AND this.trip_month = prior.trip_month + INTERVAL 1 MONTH
LEFT JOIN prices ON prices.pu_borough IS NOT DISTINCT FROM this.pu_borough
                AND prices.trip_month = this.trip_month
