SELECT pu_borough, greatest(least(floor(tip_pct / 5) * 5, 50), -5)::INTEGER AS band,
       count(*) AS trips, count(*) FILTER (tip_amount = 0) AS untipped,
       count(*) / sum(count(*)) OVER (PARTITION BY pu_borough) AS trip_share
FROM trips
WHERE payment_type = 1 AND fare_amount > 0 AND NOT isnan(tip_amount)
GROUP BY pu_borough, band
