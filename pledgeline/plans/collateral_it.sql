-- uses: sibling_pairs
WITH victims AS (
    SELECT victim.*
    FROM sibling_pairs
    WHERE 1 IN (
            culprit.cause_it_date_oms, culprit.cause_it_sourced,
            culprit.top_back_ordered, culprit.cause_appro_produit_sur_stock
        )
        OR (culprit.allocation_hours > 0 AND victim.allocation_hours = 0)
)
SELECT DISTINCT num_ett, num_cmd, date_cre_cmd, type_reservation, num_art, numero_contenant, id_unique_contenant,
    EXISTS (
        FROM victims v
        WHERE v.num_ett = s.num_ett AND v.num_cmd = s.num_cmd AND v.date_cre_cmd = s.date_cre_cmd
            AND v.num_art = s.num_art AND v.numero_contenant IS NOT DISTINCT FROM s.numero_contenant
    )::INT AS it_dommage_collateral
FROM staging_lines s
