-- uses: line_responsibility
WITH months AS (
    SELECT date_trunc('month', date_liv_initiale)::DATE AS promise_month, responsabilite,
        split_part(responsabilite, ' ', 1) AS party, count(*) AS n_rows,
        count(DISTINCT (num_ett, num_cmd, date_cre_cmd))
            FILTER (num_ett IS NOT NULL AND num_cmd IS NOT NULL AND date_cre_cmd IS NOT NULL) AS n_orders
    FROM line_responsibility
    GROUP BY ALL
)
SELECT this.*, this.n_rows / sum(this.n_rows) OVER (PARTITION BY this.promise_month) AS month_share,
    this.n_rows - coalesce(previous.n_rows, 0) AS rows_change
FROM months this
LEFT JOIN months previous
    ON previous.responsabilite = this.responsabilite AND previous.promise_month + INTERVAL 1 MONTH = this.promise_month
