-- uses: own_rule_matches, rule_labels, oa_delay_cause, collateral_supply, collateral_it
-- Every distinct promised row with each combination of its evidence, its true rules and its verdict.
WITH evidence AS (
    SELECT DISTINCT row_id, it_dommage_collateral, cause_dmg_coll_rupt_asso, delai_oa_cc, cause_dispo_retard_oa
    FROM line_facts
    JOIN collateral_it USING (num_ett, num_cmd, date_cre_cmd, num_art, id_unique_contenant)
    JOIN collateral_supply USING (num_ett, num_cmd, date_cre_cmd, num_art, id_unique_contenant)
    JOIN oa_delay_cause USING (num_ett, num_cmd, date_cre_cmd, num_art, id_unique_contenant)
), tested AS (
    SELECT *,
        own_rules
            || if(it_dommage_collateral = 1, [8], [])
            || if(cause_dispo_retard_oa > 0 AND list_contains(own_rules, 12), [10], [])
            || if(cause_dmg_coll_rupt_asso = 1, [16], []) AS true_rules
    FROM own_rule_matches LEFT JOIN evidence USING (row_id)
    WHERE date_liv_initiale IS NOT NULL
)
FROM tested JOIN rule_labels ON rule_no = list_min(true_rules)
