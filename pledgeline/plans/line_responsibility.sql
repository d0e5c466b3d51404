-- uses: classified_window
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant, date_liv_initiale,
    it_dommage_collateral, cause_dmg_coll_rupt_asso, delai_oa_cc, cause_dispo_retard_oa, rule_no, responsabilite
FROM classified_window
