SELECT num_ett, num_cmd, date_cre_cmd, count(DISTINCT customer_order_line_number) AS found_lines,
    min(nb_ligne_commande) AS declared_min, max(nb_ligne_commande) AS declared_max,
    CASE count(DISTINCT nb_ligne_commande)
        WHEN 0 THEN 'undeclared'
        WHEN 1 THEN if(found_lines < declared_min, 'lines_missing', if(found_lines > declared_min, 'lines_extra', NULL))
        ELSE 'conflicting' END AS finding
FROM staging_lines
WHERE num_ett IS NOT NULL AND num_cmd IS NOT NULL AND date_cre_cmd IS NOT NULL
GROUP BY num_ett, num_cmd, date_cre_cmd
HAVING finding IS NOT NULL
