-- uses: first_reservation, calendar_days
WITH waiting AS (
    SELECT DISTINCT num_cmd, customer_order_line_number, s.num_art, date_cre_cmd, num_foucom
    FROM staging_lines s
    ANTI JOIN first_reservation r
        ON num_cc = num_cmd AND num_lig_cc = customer_order_line_number AND r.num_art = s.num_art
    WHERE num_ett = '380' AND date_cre_cmd >= DATE '2020-01-01' AND type_reservation = 'PO (stock futur)'
        AND datetime_expedition IS NULL AND top_annulation IS DISTINCT FROM 1
), aged AS (
    SELECT num_foucom,
        (SELECT count(*) FROM calendar_days WHERE open AND day >= date_cre_cmd AND day < DATE '2022-03-31') AS days
    FROM waiting
)
SELECT num_foucom, count(*) FILTER (days <= 3) AS age_0_3, count(*) FILTER (days BETWEEN 4 AND 5) AS age_4_5,
    count(*) FILTER (days > 5) AS age_over_5, max(days) AS max_age
FROM aged
GROUP BY num_foucom
