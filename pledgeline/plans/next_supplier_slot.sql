-- uses: line_facts, calendar_days
-- Tries every slot of the ten weeks after the order.
WITH coming_days AS (
    SELECT row_id, store_number, num_foucom, created_at, date_cre_cmd + unnest(range(70))::INT AS day
    FROM line_facts
    WHERE bought
), slots AS (
    SELECT row_id, created_at,
        [heure_liv__lundi, heure_liv__mardi___, heure_liv__mercredi, heure_liv__jeudi, heure_liv__vendredi][isodow(day)]
            AS slot_hour,
        day + to_hours(if(slot_hour BETWEEN 1 AND 23, slot_hour, NULL)) AS slot
    FROM coming_days
    JOIN calendar_days USING (day)
    JOIN supplier_cadence ON magasin = store_number AND code_fournisseur = num_foucom
    WHERE open AND type_flux = 'CC'
)
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant, num_foucom, next_slot
FROM line_facts
LEFT JOIN (SELECT row_id, min(slot) AS next_slot FROM slots WHERE slot > created_at GROUP BY row_id) USING (row_id)
WHERE bought
