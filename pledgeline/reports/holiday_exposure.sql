-- uses: open_promises
SELECT code_entrepot, jour_ferie AS holiday,
    count(*) AS n_rows, count(*) FILTER (retard_non_annule > 0) AS late_rows, late_rows / n_rows AS late_share
FROM open_promises
JOIN (SELECT DISTINCT jour_ferie FROM public_holidays) ON jour_ferie >= date_cre_cmd AND jour_ferie < date_liv_initiale
WHERE isodow(jour_ferie) <= 5 AND jour_ferie <= DATE '2022-03-31'
GROUP BY 1, 2
