-- uses: open_promises, calendar_days
SELECT type_reservation, greatest(promised.open_before - created.open_before, 0) AS promised_days,
    count(*) AS n_rows, count(*) FILTER (retard_non_annule > 0) AS late_rows, late_rows / n_rows AS late_share
FROM open_promises
JOIN calendar_days created ON created.day = date_cre_cmd
JOIN calendar_days promised ON promised.day = date_liv_initiale
GROUP BY 1, 2
