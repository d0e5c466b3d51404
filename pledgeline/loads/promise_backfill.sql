-- uses: classified_history
WITH judged AS (
    SELECT *,
        count(*) FILTER (top_retard_expedito = 1) OVER whole_order > 0
            AND count(*) FILTER (top_annulation = 1 OR rule_no = 32) OVER whole_order = 0 AS broken
    FROM classified_history
    WINDOW whole_order AS (PARTITION BY num_ett, num_cmd, date_cre_cmd)
)
SELECT date_trunc('month', date_liv_initiale)::DATE AS promise_month, count(*) AS n_rows,
    count(*) FILTER (retard_non_annule > 0 AND rule_no <> 32) AS late_rows,
    count(DISTINCT num_ett || '-' || num_cmd || '-' || date_cre_cmd) FILTER (broken) AS verdict_orders
FROM judged
GROUP BY ALL
