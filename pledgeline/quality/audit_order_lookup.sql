-- uses: promise_lines
SELECT id_unique_commande,
    if(retard_non_annule_non_choix_client > 0, id_unique_commande, NULL) AS id_unique_commande_non_annule_non_choix_retard,
    if(retard_non_annule_non_choix_client > 0, id_unique_contenant, NULL) AS id_unique_ligne_non_annule_non_choix_retard,
    num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant, date_liv_initiale,
    top_annulation, top_retard_expedito, retard_non_annule,
    it_dommage_collateral, cause_dmg_coll_rupt_asso, delai_oa_cc, cause_dispo_retard_oa, responsabilite,
    retard_non_annule_non_choix_client, id_unique_commande_non_annule_non_choix_client_en_retard
FROM promise_lines
WHERE id_unique_commande IN (
    '380-90001-2021-06-15', '380-90002-2021-10-02', '380-90003-2022-02-09',
    '380-429172-2021-12-27', '380-651272-2022-01-02', '380-999503-2021-12-26'
)
