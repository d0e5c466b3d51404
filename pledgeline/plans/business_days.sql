-- uses: calendar_days
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant,
    date_liv_initiale, datetime_livraison,
    greatest(promised.open_before - created.open_before, 0) AS promised_days,
    greatest(delivered.open_before - promised.open_before, 0) AS overdue_days
FROM staging_lines
LEFT JOIN calendar_days created ON created.day = date_cre_cmd
LEFT JOIN calendar_days promised ON promised.day = date_liv_initiale
LEFT JOIN calendar_days delivered ON delivered.day = datetime_livraison::DATE
