-- uses: typed_order_lines
SELECT DISTINCT *,
    CASE WHEN partition_date < TIMESTAMP '2020-01-01' THEN 'old'
         WHEN tc_po_line_id IS NULL THEN 'no_number'
         WHEN contains(tc_po_line_id, ':') THEN 'kit_component'
         WHEN num_lig_cc IS NULL THEN 'bad_number'
         WHEN num_art IS NULL THEN 'bad_article'
         ELSE 'in_scope' END AS scope
FROM typed_order_lines
