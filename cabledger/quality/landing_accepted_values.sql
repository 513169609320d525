SELECT *, count(*) AS failures
FROM (
    SELECT file_month, 'VendorID' AS column_name, VendorID::DOUBLE AS bad_number,
           NULL::VARCHAR AS bad_text
    FROM raw_trips WHERE VendorID NOT IN (1, 2)
    UNION ALL SELECT file_month, 'payment_type', payment_type, NULL
    FROM raw_trips WHERE payment_type NOT IN (1, 2, 3, 4)
    UNION ALL SELECT file_month, 'RatecodeID', RatecodeID, NULL
    FROM raw_trips WHERE RatecodeID NOT IN (1, 2, 3, 4, 5, 6)
    UNION ALL SELECT file_month, 'store_and_fwd_flag', NULL, store_and_fwd_flag
    FROM raw_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
)
GROUP BY ALL
