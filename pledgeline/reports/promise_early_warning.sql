-- uses: calendar_days
WITH unreleased AS (
    SELECT *,
        CASE WHEN date_livraison_entrepot_prevu::DATE > DATE '2022-03-31' AND date_reception_entrepot IS NULL
            THEN date_livraison_entrepot_prevu::DATE ELSE DATE '2022-03-31' END AS ready
    FROM staging_lines
    WHERE num_ett || num_cmd || date_cre_cmd || customer_order_line_number || code_entrepot IS NOT NULL
        AND date_generation_do IS NULL AND datetime_expedition IS NULL AND coalesce(top_annulation, 0) <> 1
),
shipments AS (
    SELECT *, first_value(ready) OVER together AS release_date,
        first_value(customer_order_line_number) OVER together AS slowest_line
    FROM unreleased
    WINDOW together AS (
        PARTITION BY num_ett, num_cmd, date_cre_cmd, code_entrepot, date_liv_initiale
        ORDER BY ready DESC, customer_order_line_number
    )
)
SELECT DISTINCT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, code_entrepot, date_liv_initiale,
    release_date, if(release_date = DATE '2022-03-31', NULL, slowest_line) AS waits_for_line,
    CASE WHEN delai_contractuel_expedition = 0 THEN release_date
         WHEN delai_contractuel_expedition BETWEEN 1 AND 1000 THEN due.day END AS expected_delivery
FROM shipments
JOIN calendar_days released ON released.day = release_date
LEFT JOIN (FROM calendar_days WHERE open) due
    ON due.open_before + 1 = released.open_before + released.open::INT + delai_contractuel_expedition
WHERE date_liv_initiale >= DATE '2022-03-31' AND date_liv_initiale < expected_delivery
