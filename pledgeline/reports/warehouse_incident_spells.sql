-- uses: line_facts
WITH days AS (
    SELECT code_entrepot, date_cutoff AS day, count(*) AS n_rows, count(*) FILTER (missed) AS missed_rows,
        row_number() OVER (PARTITION BY code_entrepot ORDER BY date_cutoff) AS place
    FROM line_facts
    WHERE code_entrepot IS NOT NULL AND missed IS NOT NULL
    GROUP BY code_entrepot, date_cutoff
), bad_days AS (
    SELECT *, place - row_number() OVER (PARTITION BY code_entrepot ORDER BY day) AS spell
    FROM days this
    WHERE (
        SELECT this.missed_rows * sum(past.n_rows) > 2 * this.n_rows * sum(past.missed_rows)
        FROM days past
        WHERE past.code_entrepot = this.code_entrepot AND this.day - past.day BETWEEN 1 AND 28
    )
)
SELECT code_entrepot, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
    sum(n_rows)::BIGINT AS n_rows, sum(missed_rows)::BIGINT AS missed_rows
FROM bad_days
GROUP BY code_entrepot, spell
