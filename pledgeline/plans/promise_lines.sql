-- uses: classified_window, late_orders
WITH verdicts AS (
    SELECT c.*, late.id_unique_commande AS late_order_id, if(rule_no = 32, 0, retard_non_annule) AS counted
    FROM classified_window c LEFT JOIN late_orders late USING (num_ett, num_cmd, date_cre_cmd)
)
SELECT s.*, s.nb_ligne_commande AS nb_ligne_dans_cmd,
    it_dommage_collateral, cause_dmg_coll_rupt_asso, delai_oa_cc, cause_dispo_retard_oa, responsabilite,
    if(s.retard_non_annule > 0, counted, 0) AS retard_non_annule_non_choix_client,
    if(s.retard_non_annule_j1 > 0, counted, 0) AS retard_non_annule_non_choix_client_j1,
    if(s.retard_non_annule_j2 > 0, counted, 0) AS retard_non_annule_non_choix_client_j2,
    if(s.retard_non_annule_j3 > 0, counted, 0) AS retard_non_annule_non_choix_client_j3,
    if(s.retard_non_annule_j4 > 0, counted, 0) AS retard_non_annule_non_choix_client_j4,
    if(s.retard_non_annule_j5 > 0, counted, 0) AS retard_non_annule_non_choix_client_j5,
    s.num_ett || '-' || s.num_cmd || '-' || s.date_cre_cmd AS id_unique_commande,
    late_order_id AS id_unique_commande_non_annule_non_choix_client_en_retard
FROM (SELECT DISTINCT * FROM staging_lines) s
JOIN verdicts ON row_id = md5(to_json(s))
