WITH flags AS (
    SELECT DISTINCT *, coalesce(retard_non_annule, 0) > 0 AS counted,
        [
            coalesce(flag, 0) > 0 FOR flag IN [
                retard_non_annule, retard_non_annule_j1, retard_non_annule_j2,
                retard_non_annule_j3, retard_non_annule_j4, retard_non_annule_j5
            ]
        ] AS depths
    FROM staging_lines
)
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant,
    top_annulation, top_retard_expedito, retard_non_annule,
    CASE WHEN counted AND top_annulation = 1 THEN 'cancelled_but_counted'
         WHEN counted AND coalesce(top_retard_expedito, 0) <> 1 THEN 'counted_but_not_late'
         WHEN NOT counted AND top_retard_expedito = 1 AND coalesce(top_annulation, 0) <> 1 THEN 'late_but_not_counted'
         WHEN depths <> list_reverse_sort(depths) THEN 'depth_skipped'
         WHEN retard_non_annule > 1 THEN 'counted_repeatedly' END AS finding
FROM flags
WHERE finding IS NOT NULL
