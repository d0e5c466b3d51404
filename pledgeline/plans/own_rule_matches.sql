-- uses: line_facts
-- Every distinct staging row with the numbers of the rules that it meets by itself.
SELECT *, list_filter([
    if(top_annulation = 1, 1, 0),
    if(top_retard_expedito = 0, 2, 0),
    if(payment_minutes > 60, 3, 0),
    if(cause_it_date_oms = 1 AND canal_origine = 'MAG', if(cod_atprep IS NULL, 5, 4), 0),
    if(cause_it_date_oms = 1, 6, 0),
    if(top_back_ordered = 1, 7, 0),
    if(bought AND categorie_entrepot = 'Autres', 9, 0),
    if(bought AND planned >= date_liv_initiale, 11, 0),
    if(bought AND received > planned, 12, 0),
    if(bought AND blocked AND cause_stock_bloque = 'Cause stock bloqué Appro', 13, 0),
    if(bought AND blocked AND cause_stock_bloque = 'Cause stock bloqué fournisseur', 14, 0),
    if(bought AND cause_retard_generation_do = 1, 15, 0),
    if(top_do_annule = 1, 17, 0),
    if(cause_retard_valorisation = 1, 18, 0),
    if(cause_retard_en_preparation = 1, 19, 0),
    if(retard_en_sortie = 1 AND nb_jour_blocage > (cause_stock_bloque <> 'Cause stock bloqué entrepôt')::INT, 20, 0),
    if(missed AND (datetime_preparation_started > cutoff_at OR preparation_wait_hours > 24), 21, 0),
    if(missed, 22, 0),
    if(missed AND cause_en_balance_entrepot_ou_transport = 1, 23, 0),
    if(top_transport_absence_donnee_expedito = 1, 24, 0),
    if(top_cause_tpt_desynchro_flux = 1, 25, 0),
    if(top_cause_tpt_consignation BETWEEN 1 AND 3, 25 + top_cause_tpt_consignation, 0)::INT,
    if(top_cause_tpt_expedition_manquante = 1, 29, 0),
    if(top_cause_tpt_delai_prise_en_charge = 1, 30, 0),
    if(top_cause_tpt_delai_prise_rendez_vous = 1, 31, 0),
    if(top_cause_tpt_client = 1, 32, 0),
    if(top_cause_tpt_avarie = 1, 33, 0),
    if(nom_transporteur_agg = 'En attente' AND tr_datetime_expedition_wms IS NULL, 34, 0),
    35
], lambda n: n > 0) AS own_rules
FROM line_facts
