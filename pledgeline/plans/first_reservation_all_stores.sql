-- uses: typed_allocations, typed_order_lines, typed_orders
-- The reservations that no other reservation of the same entry precedes.
WITH candidates AS (
    SELECT o.tc_purchase_orders_id AS code, l.tc_po_line_id, o.store_text,
        o.unit_text AS num_bu, o.num_mag, o.num_cc, l.num_lig_cc, l.created_dttm AS date_creation, l.num_art,
        a.a_createddate AS date_rattachement_oa, a.a_invobjectid AS numero_reservation,
        coalesce(a.a_createddate, TIMESTAMP '-infinity') AS sort_time
    FROM typed_orders o
    JOIN typed_order_lines l USING (purchase_orders_id)
    JOIN typed_allocations a ON a.order_id = l.purchase_orders_id AND a.line_id = l.purchase_orders_line_item_id
    WHERE least(o.partition_date, l.partition_date, a.partition_date) >= TIMESTAMP '2020-01-01'
        AND o.num_bu = '001' AND o.store_text <> 'OC-' AND NOT regexp_matches(o.number_text, '^(SIMU|LS)')
        AND NOT contains(l.tc_po_line_id, ':') AND a.a_invobjectid IS NOT NULL
)
SELECT DISTINCT * EXCLUDE (code, tc_po_line_id, sort_time)
FROM candidates c
WHERE NOT EXISTS (
    FROM candidates earlier
    WHERE earlier.code = c.code AND earlier.tc_po_line_id = c.tc_po_line_id
        AND earlier.date_creation IS NOT DISTINCT FROM c.date_creation AND earlier.sort_time < c.sort_time
)
