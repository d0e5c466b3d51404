-- uses: first_reservation
WITH staged AS (
    SELECT num_cmd, customer_order_line_number, num_art, count(DISTINCT date_cre_cmd) AS dates
    FROM staging_lines
    WHERE num_ett = '380' AND date_cre_cmd >= DATE '2020-01-01'
    GROUP BY ALL
), reserved AS (
    SELECT num_cc AS num_cmd, num_lig_cc AS customer_order_line_number, num_art,
        count(DISTINCT coalesce(date_rattachement_oa, TIMESTAMP '-infinity')) AS times
    FROM first_reservation
    GROUP BY ALL
)
SELECT num_cmd, customer_order_line_number, num_art,
    coalesce(dates, 0) AS n_order_dates, coalesce(times, 0) AS n_reservation_times,
    CASE WHEN times IS NULL THEN 'no_reservation' WHEN dates IS NULL THEN 'no_staging_line'
         WHEN dates > 1 THEN 'number_reused' ELSE 'several_reservations' END AS finding
FROM staged FULL JOIN reserved USING (num_cmd, customer_order_line_number, num_art)
WHERE num_cmd IS NOT NULL AND customer_order_line_number IS NOT NULL AND num_art IS NOT NULL
    AND (dates = 1 AND times = 1) IS NOT TRUE
