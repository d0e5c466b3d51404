WITH flag_values AS (
    FROM (
        SELECT date_trunc('month', date_liv_initiale)::DATE AS promise_month,
            COLUMNS(lambda name: regexp_matches(name, '^(top|cause|retard)_') AND name <> 'cause_stock_bloque')::BIGINT
        FROM (SELECT DISTINCT * FROM staging_lines WHERE date_liv_initiale IS NOT NULL)
    ) UNPIVOT INCLUDE NULLS (flag FOR flag_name IN (COLUMNS(* EXCLUDE (promise_month))))
),
months AS (
    SELECT flag_name, promise_month, count(*) AS n_rows, count(*) - count(flag) AS n_null,
        count(*) FILTER (flag > 0) AS n_set
    FROM flag_values
    GROUP BY ALL
),
based AS (
    SELECT m.*, coalesce(sum(b.n_rows), 0)::BIGINT AS base_rows, coalesce(sum(b.n_set), 0)::BIGINT AS base_set
    FROM months m
    LEFT JOIN months b
        ON b.flag_name = m.flag_name AND date_diff('month', b.promise_month, m.promise_month) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT * EXCLUDE (p),
    CASE WHEN base_rows > 0 AND p > 0 AND p < 1
        THEN (n_set / n_rows - base_set / base_rows) / sqrt(p * (1 - p) * (1 / n_rows + 1 / base_rows))
    END AS drift_score
FROM (SELECT *, (n_set + base_set) / (n_rows + base_rows) AS p FROM based)
