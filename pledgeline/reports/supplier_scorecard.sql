WITH receipts AS (
    SELECT DISTINCT *, date_reception_entrepot::DATE - date_livraison_entrepot_prevu::DATE AS gap
    FROM staging_lines
    WHERE type_reservation = 'PO (stock futur)' AND num_foucom IS NOT NULL
), suppliers AS (
    SELECT num_foucom, count(*) AS n_rows, count(*) - count(date_reception_entrepot) AS open_rows,
        count(*) FILTER (gap > 0) AS late_receipts, avg(gap) FILTER (gap > 0) AS mean_days_late,
        coalesce(sum(nb_jour_blocage) FILTER (
            cod_blocage IS NOT NULL AND cause_stock_bloque = 'Cause stock bloqué fournisseur'
        ), 0)::BIGINT AS blocked_days
    FROM receipts
    GROUP BY num_foucom
)
SELECT *,
    1 + (SELECT count(*) FROM suppliers worse WHERE worse.late_receipts > this.late_receipts) AS late_rank,
    (SELECT sum(late_receipts) FROM suppliers worse WHERE worse.late_receipts >= this.late_receipts)
        / (SELECT nullif(sum(late_receipts), 0) FROM suppliers) AS running_share
FROM suppliers this
