-- uses: line_facts
SELECT s.code_entrepot, s.datetime_expedition::DATE AS ship_day, count(*) AS n_rows,
    count(*) FILTER (cutoff_at IS NULL) AS no_cutoff,
    count(*) FILTER (s.datetime_expedition > cutoff_at) AS missed,
    count(*) FILTER (s.datetime_expedition > cutoff_at + INTERVAL 45 MINUTE) AS missed_over_45
FROM staging_lines s
LEFT JOIN (SELECT DISTINCT date_cutoff, heure_cutoff, cutoff_at FROM line_facts) USING (date_cutoff, heure_cutoff)
WHERE s.datetime_expedition IS NOT NULL
GROUP BY ALL
