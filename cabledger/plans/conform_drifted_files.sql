SELECT * EXCLUDE (source, file_month, revision, district_fee, reason, is_clean)
FROM judged WHERE source = 'drifted' AND is_clean
