-- uses: promise_lines
SELECT count(*) AS n_rows,
    count(DISTINCT id_unique_commande) FILTER (retard_non_annule_non_choix_client > 0) AS late_orders,
    count(DISTINCT id_unique_contenant) FILTER (retard_non_annule_non_choix_client > 0) AS late_containers,
    count(DISTINCT id_unique_commande_non_annule_non_choix_client_en_retard) AS verdict_orders
FROM promise_lines
