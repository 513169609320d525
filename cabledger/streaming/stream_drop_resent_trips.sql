SELECT DISTINCT * EXCLUDE (source, file_month, revision, district_fee)
FROM delivered
WHERE source = 'raw'
  AND date_diff('month', pickup_datetime, strptime(file_month, '%Y-%m')) IN (0, 1)
