WITH articles AS (
    SELECT code_entrepot, date_trunc('quarter', date_liv_initiale)::DATE AS promise_quarter, num_art,
        count(DISTINCT (num_ett, num_cmd, date_cre_cmd)) FILTER (retard_non_annule > 0) AS late_orders,
        count(DISTINCT (num_ett, num_cmd, date_cre_cmd)) AS n_orders
    FROM staging_lines
    WHERE num_ett IS NOT NULL AND num_cmd IS NOT NULL AND date_cre_cmd IS NOT NULL
        AND num_art IS NOT NULL AND code_entrepot IS NOT NULL AND date_liv_initiale IS NOT NULL
    GROUP BY ALL
)
SELECT code_entrepot, promise_quarter,
    (row_number() OVER (PARTITION BY code_entrepot, promise_quarter ORDER BY late_orders DESC, num_art))::INT AS place,
    num_art, late_orders, n_orders
FROM articles
WHERE late_orders > 0
QUALIFY place <= 10
