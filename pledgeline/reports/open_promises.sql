-- The distinct uncancelled rows that have both an order date and a promise.
SELECT DISTINCT *
FROM staging_lines
WHERE date_cre_cmd IS NOT NULL AND date_liv_initiale IS NOT NULL AND top_annulation IS DISTINCT FROM 1
