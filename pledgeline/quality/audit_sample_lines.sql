-- uses: promise_lines, audit_sample
SELECT *,
    if(retard_non_annule_non_choix_client > 0, id_unique_commande, NULL) AS late_order,
    if(retard_non_annule_non_choix_client > 0, id_unique_contenant, NULL) AS late_container
FROM promise_lines SEMI JOIN audit_sample USING (id_unique_commande)
