-- uses: line_facts
-- Every pair of a row released late and a late purchase on another line of the same release.
SELECT victim, culprit
FROM line_facts victim
JOIN line_facts culprit USING (num_ett, num_cmd, date_cre_cmd, code_entrepot)
WHERE victim.cause_retard_generation_do = 1 AND NOT victim.bought
    AND culprit.bought AND culprit.retard_non_annule = 1
    AND victim.date_generation_do IS NOT DISTINCT FROM culprit.date_generation_do
    AND victim.customer_order_line_number <> culprit.customer_order_line_number
