-- uses: line_responsibility, late_orders
WITH faulty AS (
    SELECT *, split_part(responsabilite, ' ', 1) AS party,
        count(*) OVER (PARTITION BY num_ett, num_cmd, date_cre_cmd, rule_no) AS frequency
    FROM line_responsibility SEMI JOIN late_orders USING (num_ett, num_cmd, date_cre_cmd)
    WHERE rule_no >= 3
)
SELECT num_ett, num_cmd, date_cre_cmd, first(rule_no ORDER BY frequency DESC, rule_no) AS main_rule_no,
    count(*) FILTER (party = 'VENTE') AS n_vente, count(*) FILTER (party = 'IT') AS n_it,
    count(*) FILTER (party = 'DISPO') AS n_dispo, count(*) FILTER (party = 'ENT') AS n_ent,
    count(*) FILTER (party = 'TPT') AS n_tpt, if(count(DISTINCT party) = 1, min(party), NULL) AS sole_party
FROM faulty
GROUP BY num_ett, num_cmd, date_cre_cmd
