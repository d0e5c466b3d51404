-- uses: line_facts
WITH shipments AS (
    FROM line_facts
    WHERE code_entrepot IS NOT NULL AND nom_transporteur_agg IS NOT NULL
        AND datetime_generation_do IS NOT NULL AND datetime_expedition IS NOT NULL
), overtakes AS (
    SELECT slow.row_id, min(fast.datetime_expedition) AS first_overtaken_at
    FROM shipments slow JOIN shipments fast USING (code_entrepot, nom_transporteur_agg)
    WHERE slow.missed
        AND fast.datetime_generation_do > slow.datetime_generation_do
        AND fast.datetime_expedition < slow.datetime_expedition
    GROUP BY ALL
)
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant,
    code_entrepot, nom_transporteur_agg, datetime_expedition,
    first_overtaken_at IS NOT NULL AS overtaken, first_overtaken_at
FROM shipments LEFT JOIN overtakes USING (row_id)
WHERE missed
