-- uses: line_facts
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant, num_foucom,
    (categorie_entrepot = 'Autres') IS TRUE AS third_party_warehouse,
    (planned >= date_liv_initiale) IS TRUE AS planned_past_promise,
    received > planned AS received_late,
    blocked AS unblocked_late,
    (cause_retard_generation_do = 1) IS TRUE AS released_late
FROM line_facts
WHERE bought AND (third_party_warehouse OR planned_past_promise OR received_late OR unblocked_late OR released_late)
