-- uses: line_facts, delivery_days
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant,
    num_foucom, retard_non_annule,
    cadence_lundi, cadence_mardi, cadence_mercredi, cadence_jeudi, cadence_vendredi, nb_cadence_semaine
FROM line_facts
LEFT JOIN delivery_days ON magasin = store_number AND code_fournisseur = if(retard_non_annule = 1, num_foucom, NULL)
