-- uses: classified_window
SELECT *, num_ett || '-' || num_cmd || '-' || date_cre_cmd AS id_unique_commande
FROM (
    SELECT num_ett, num_cmd, date_cre_cmd FROM classified_window WHERE top_retard_expedito = 1
    EXCEPT
    SELECT num_ett, num_cmd, date_cre_cmd FROM classified_window WHERE top_annulation = 1 OR rule_no = 32
)
