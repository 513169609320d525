SELECT * EXCLUDE (extra, mta_tax, improvement_surcharge) FROM trips
