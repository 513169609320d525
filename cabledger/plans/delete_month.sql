SELECT * FROM loaded_trips WHERE strftime(pickup_datetime, '%Y-%m') IS DISTINCT FROM '2023-12'
