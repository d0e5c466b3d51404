-- uses: sibling_pairs, oa_delay_cause
-- The sibling pairs whose culprit's supply came late.
SELECT victim, culprit
FROM sibling_pairs
WHERE culprit.categorie_entrepot = 'Autres' OR culprit.planned >= culprit.date_liv_initiale
    OR culprit.received > culprit.planned OR culprit.blocked OR culprit.cause_retard_generation_do = 1
    OR culprit.row_id IN (
        SELECT row_id
        FROM line_facts JOIN oa_delay_cause USING (num_ett, num_cmd, date_cre_cmd, num_art)
        WHERE cause_dispo_retard_oa > 0
    )
