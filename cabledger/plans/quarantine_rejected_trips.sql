SELECT file_month, reason,
       * EXCLUDE (file_month, reason, trip_duration_minutes, cost_per_mile, is_clean)
FROM landed WHERE reason IS NOT NULL
