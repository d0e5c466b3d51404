-- uses: line_facts, delivery_days
WITH routes AS (
    SELECT store_number AS magasin, num_foucom AS code_fournisseur, count(*) AS late_rows
    FROM line_facts
    WHERE bought AND retard_non_annule = 1 AND store_number IS NOT NULL AND num_foucom IS NOT NULL
    GROUP BY ALL
)
SELECT magasin, code_fournisseur, late_rows,
    min(nb_cadence_semaine) AS fewest_days, max(nb_cadence_semaine) AS most_days,
    CASE count(DISTINCT nb_cadence_semaine)
        WHEN 0 THEN 'no_cadence'
        WHEN 1 THEN if(most_days = 0, 'no_delivery_day', NULL)
        ELSE 'conflicting' END AS finding
FROM routes LEFT JOIN delivery_days USING (magasin, code_fournisseur)
GROUP BY magasin, code_fournisseur, late_rows
HAVING finding IS NOT NULL
