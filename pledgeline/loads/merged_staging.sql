-- uses: current_updates
SELECT *, NULL::TIMESTAMP AS extract_ts
FROM staging_lines ANTI JOIN current_updates USING (num_ett, num_cmd, date_cre_cmd)
UNION
FROM current_updates
