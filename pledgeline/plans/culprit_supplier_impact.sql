-- uses: late_supply_pairs
SELECT culprit.num_foucom,
    count(DISTINCT culprit.row_id) AS culprit_rows,
    count(DISTINCT victim.row_id) AS victim_rows,
    count(DISTINCT (victim.num_ett, victim.num_cmd, victim.date_cre_cmd)) AS n_orders
FROM late_supply_pairs
GROUP BY ALL
