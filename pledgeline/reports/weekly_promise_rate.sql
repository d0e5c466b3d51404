-- uses: promise_lines
WITH promised_orders AS (
    SELECT date_trunc('week', max(date_liv_initiale))::DATE AS week_start, bool_or(top_annulation = 1) AS cancelled,
        count(id_unique_commande_non_annule_non_choix_client_en_retard) > 0 AS late
    FROM promise_lines
    WHERE id_unique_commande IS NOT NULL
    GROUP BY num_ett, num_cmd, date_cre_cmd
), weeks AS (
    SELECT week_start, count(*) AS n_orders,
        count(*) FILTER (cancelled) AS cancelled_orders, count(*) FILTER (late) AS late_orders
    FROM promised_orders
    GROUP BY week_start
)
SELECT *, 1 - late_orders / nullif(n_orders - cancelled_orders, 0) AS promise_rate,
    1 - sum(late_orders) OVER recent / nullif(sum(n_orders - cancelled_orders) OVER recent, 0) AS promise_rate_4w
FROM weeks
WINDOW recent AS (ORDER BY week_start RANGE INTERVAL 21 DAY PRECEDING)
