-- uses: current_updates
WITH statuses AS (
    SELECT num_ett, num_cmd, date_cre_cmd, extract_ts,
        CASE WHEN bool_or(top_annulation = 1) THEN 'cancelled'
             WHEN bool_or(top_retard_expedito = 1) THEN 'late'
             WHEN count(datetime_livraison) = count(*) THEN 'delivered'
             ELSE 'open' END AS status
    FROM current_updates
    GROUP BY num_ett, num_cmd, date_cre_cmd, extract_ts
), first_late AS (
    SELECT num_ett, num_cmd, date_cre_cmd, min(extract_ts) AS first_late_ts
    FROM staging_updates
    WHERE top_retard_expedito = 1
    GROUP BY ALL
)
FROM statuses LEFT JOIN first_late USING (num_ett, num_cmd, date_cre_cmd)
