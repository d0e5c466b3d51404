-- uses: merged_staging
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant,
    top_annulation, top_retard_expedito, datetime_expedition, datetime_livraison, extract_ts
FROM merged_staging
