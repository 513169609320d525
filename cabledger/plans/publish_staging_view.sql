SELECT * EXCLUDE (tip_pct) FROM trips
