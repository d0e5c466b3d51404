-- uses: late_supply_pairs
SELECT DISTINCT num_ett, num_cmd, date_cre_cmd, type_reservation, num_art, id_unique_contenant,
    EXISTS (
        FROM late_supply_pairs
        WHERE victim.num_ett = s.num_ett AND victim.num_cmd = s.num_cmd AND victim.date_cre_cmd = s.date_cre_cmd
            AND victim.num_art = s.num_art AND victim.numero_contenant IS NOT DISTINCT FROM s.numero_contenant
    )::INT AS cause_dmg_coll_rupt_asso
FROM staging_lines s
