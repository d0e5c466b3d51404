-- uses: calendar_days
SELECT code_entrepot, day AS backlog_day, count(*) AS overdue_rows, sum(day - date_liv_initiale)::BIGINT AS overdue_days
FROM (SELECT DISTINCT * FROM staging_lines WHERE top_annulation IS DISTINCT FROM 1)
JOIN calendar_days ON day > date_liv_initiale AND day < coalesce(datetime_livraison::DATE, DATE 'infinity')
WHERE open AND day <= DATE '2022-03-31'
GROUP BY ALL
