SELECT * EXCLUDE (source, revision, district_fee),
       count(*) FILTER (source = 'raw') AS copies_before,
       count(*) FILTER (source = 'reissued') AS copies_after
FROM delivered d SEMI JOIN current_editions e
    ON d.file_month = e.file_month AND e.revision IS NOT NULL
   AND (source = 'raw' OR (source = 'reissued' AND d.revision = e.revision))
GROUP BY ALL
HAVING copies_before <> copies_after
