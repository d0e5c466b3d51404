-- uses: classified_window, rule_labels
-- The restored rules take the places 6.5 and 16.5.
WITH edited AS (
    SELECT responsabilite,
        least(
            list_min([n FOR n IN true_rules IF n NOT BETWEEN 26 AND 28 OR top_cause_tpt_delai_prise_en_charge = 0]),
            if(cause_it_sourced = 1, 6.5, NULL),
            if(cause_appro_produit_sur_stock = 1, 16.5, NULL)
        ) AS place
    FROM classified_window
), edited_labels(place, edited_responsabilite) AS (
    FROM rule_labels
    UNION ALL VALUES (6.5, 'IT - Lignes au statut Sourced'), (16.5, 'APPRO- Cause Appro produit sur stock')
)
SELECT responsabilite, edited_responsabilite, count(*) AS n_rows
FROM edited JOIN edited_labels USING (place)
GROUP BY ALL
