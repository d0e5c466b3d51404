-- uses: promise_lines
SELECT responsabilite,
    (row_number() OVER (PARTITION BY responsabilite ORDER BY sha256(id_unique_commande)))::INT AS draw_no,
    id_unique_commande, count(*) OVER (PARTITION BY responsabilite) AS population
FROM (SELECT DISTINCT responsabilite, id_unique_commande FROM promise_lines WHERE id_unique_commande IS NOT NULL)
QUALIFY draw_no <= 20
