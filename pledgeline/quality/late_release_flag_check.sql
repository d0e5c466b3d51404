SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant,
    strftime(datetime_generation_do, '%H:%M:%S') AS release_time, cause_retard_generation_do,
    if(datetime_generation_do::DATE > date_liv_initiale OR days_short > if(release_time < '06:30:00', 0, 1), 1, 0)
        AS expected_flag
FROM (
    SELECT DISTINCT *, delai_contractuel_expedition::BIGINT - delai_livraison_post_do AS days_short FROM staging_lines
)
WHERE datetime_generation_do IS NOT NULL AND cause_retard_generation_do IS DISTINCT FROM expected_flag
