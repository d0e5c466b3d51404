-- uses: classified_window
SELECT num_ett, num_cmd, date_cre_cmd, num_art, id_unique_contenant,
    count(DISTINCT row_id) AS staging_rows, count(*) AS published_rows,
    count(DISTINCT (delai_oa_cc, cause_dispo_retard_oa)) AS n_delays,
    count(DISTINCT cause_dmg_coll_rupt_asso) AS n_supply_flags, count(DISTINCT it_dommage_collateral) AS n_it_flags,
    count(DISTINCT responsabilite) AS n_labels
FROM classified_window
GROUP BY ALL
HAVING published_rows > staging_rows
