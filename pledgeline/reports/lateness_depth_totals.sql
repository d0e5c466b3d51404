-- uses: promise_lines
SELECT total_level,
    if(total_level IN ('both', 'warehouse'), code_entrepot, NULL) AS code_entrepot,
    if(total_level IN ('both', 'carrier'), nom_transporteur_agg, NULL) AS nom_transporteur_agg,
    count(*) AS n_rows,
    sum(coalesce(retard_non_annule_non_choix_client, 0))::BIGINT AS late,
    sum(coalesce(retard_non_annule_non_choix_client_j1, 0))::BIGINT AS late_j1,
    sum(coalesce(retard_non_annule_non_choix_client_j2, 0))::BIGINT AS late_j2,
    sum(coalesce(retard_non_annule_non_choix_client_j3, 0))::BIGINT AS late_j3,
    sum(coalesce(retard_non_annule_non_choix_client_j4, 0))::BIGINT AS late_j4,
    sum(coalesce(retard_non_annule_non_choix_client_j5, 0))::BIGINT AS late_j5
FROM (SELECT *, unnest(['both', 'warehouse', 'carrier', 'total']) AS total_level FROM promise_lines)
GROUP BY 1, 2, 3
