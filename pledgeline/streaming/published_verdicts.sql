-- uses: promise_lines
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant, date_liv_initiale,
    it_dommage_collateral, cause_dmg_coll_rupt_asso, delai_oa_cc, cause_dispo_retard_oa, responsabilite,
    retard_non_annule_non_choix_client, id_unique_commande_non_annule_non_choix_client_en_retard
FROM promise_lines
