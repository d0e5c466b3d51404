-- uses: promise_lines
SELECT split_part(responsabilite, ' ', 1) AS party, date_trunc('month', date_liv_initiale)::DATE AS promise_month,
    num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant, date_liv_initiale,
    code_entrepot, num_foucom, nom_transporteur_agg, datetime_livraison, commentaire, responsabilite,
    retard_non_annule_non_choix_client
FROM promise_lines
WHERE retard_non_annule_non_choix_client > 0 AND party IN ('VENTE', 'IT', 'DISPO', 'ENT', 'TPT')
