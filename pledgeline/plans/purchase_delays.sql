-- uses: line_facts, first_reservation_all_stores, delivery_days, calendar_days
-- Delays and causes twice: with only the web store's reservations known, and with those of all stores.
WITH known AS (
    SELECT *, unnest(if(store_text = '380', ['web', 'all'], ['all'])) AS stores FROM first_reservation_all_stores
), waits AS (
    SELECT s.stores, s.num_ett, s.num_cmd, s.date_cre_cmd, s.num_art, s.id_unique_contenant,
        nb_cadence_semaine AS weekly,
        greatest(reserved.open_before - created.open_before, 0)
            - (hour(date_rattachement_oa) IS NOT DISTINCT FROM 6)::INT AS delai_oa_cc
    FROM (SELECT *, unnest(['web', 'all']) AS stores FROM line_facts) s
    LEFT JOIN known r
        ON r.stores = s.stores AND lpad(r.num_mag::VARCHAR, 3, '0') = s.num_ett AND r.num_cc = s.num_cmd
        AND r.num_lig_cc = s.customer_order_line_number AND r.num_art = s.num_art
    LEFT JOIN delivery_days ON magasin = store_number AND code_fournisseur = if(retard_non_annule = 1, num_foucom, NULL)
    LEFT JOIN calendar_days created ON created.day = date_cre_cmd
    LEFT JOIN calendar_days reserved ON reserved.day = coalesce(date_rattachement_oa::DATE, DATE '2022-03-31')
)
SELECT DISTINCT * EXCLUDE (weekly),
    CASE WHEN delai_oa_cc <= 3 OR weekly = 0 THEN 0
         WHEN weekly IS NULL THEN 3
         WHEN weekly > 1 THEN 2
         ELSE (delai_oa_cc > 5)::INT END AS cause_dispo_retard_oa
FROM waits
