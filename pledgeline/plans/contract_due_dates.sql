-- uses: calendar_days
WITH dated AS (
    SELECT s.*,
        CASE WHEN delai_contractuel_expedition = 0 THEN released.day
             WHEN delai_contractuel_expedition BETWEEN 1 AND 1000 THEN due.day END AS due_date
    FROM (SELECT DISTINCT * FROM staging_lines) s
    JOIN calendar_days released ON released.day = datetime_generation_do::DATE
    LEFT JOIN (FROM calendar_days WHERE open) due
        ON due.open_before + 1 = released.open_before + released.open::INT + delai_contractuel_expedition
)
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant,
    datetime_generation_do, delai_contractuel_expedition, due_date,
    datetime_livraison::DATE <= due_date AS delivered_in_time
FROM dated
