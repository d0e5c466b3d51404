-- uses: own_rule_matches, rule_labels
-- The first rule that each row meets by itself within each family of rules.
WITH firsts AS (
    SELECT row_id, min(n) AS rule_no,
        CASE WHEN n <= 8 THEN 'sales_it' WHEN n <= 16 THEN 'supply' WHEN n <= 23 THEN 'warehouse' ELSE 'transport' END
            AS rule_family
    FROM (SELECT row_id, unnest(own_rules) AS n FROM own_rule_matches)
    GROUP BY row_id, rule_family
)
SELECT rule_family, num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant,
    rule_no, responsabilite
FROM line_facts JOIN firsts USING (row_id) JOIN rule_labels USING (rule_no)
WHERE rule_family = 'sales_it' OR top_retard_expedito IS DISTINCT FROM 0
