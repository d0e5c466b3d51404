-- The rows of each completely named order's latest extract.
FROM staging_updates
SEMI JOIN (SELECT num_ett, num_cmd, date_cre_cmd, max(extract_ts) AS extract_ts FROM staging_updates GROUP BY ALL)
    USING (num_ett, num_cmd, date_cre_cmd, extract_ts)
