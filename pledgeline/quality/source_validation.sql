WITH checked(table_name, column_name, kind) AS (
    VALUES ('staging_lines', 'num_ett', 'integer'),
        ('staging_lines', 'heure_cre_cmd', 'time'),
        ('staging_lines', 'heure_cutoff', 'time'),
        ('oms_allocations', 'a_orderid', 'integer'),
        ('oms_allocations', 'a_orderlineid', 'integer'),
        ('oms_order_lines', 'sku', 'integer'),
        ('oms_order_lines', 'tc_po_line_id', 'line'),
        ('oms_orders', 'tc_purchase_orders_id', 'code')
), cells(column_name, text) AS (
    SELECT 'num_ett', num_ett FROM staging_lines
    UNION ALL SELECT 'heure_cre_cmd', heure_cre_cmd FROM staging_lines
    UNION ALL SELECT 'heure_cutoff', heure_cutoff FROM staging_lines
    UNION ALL SELECT 'a_orderid', a_orderid FROM oms_allocations
    UNION ALL SELECT 'a_orderlineid', a_orderlineid FROM oms_allocations
    UNION ALL SELECT 'sku', sku FROM oms_order_lines
    UNION ALL SELECT 'tc_po_line_id', tc_po_line_id FROM oms_order_lines
    UNION ALL SELECT 'tc_purchase_orders_id', tc_purchase_orders_id FROM oms_orders
)
SELECT table_name, checked.column_name, count(cells.column_name) AS n_rows, n_rows - count(text) AS n_null,
    count(text) FILTER (NOT CASE kind
        WHEN 'integer' THEN try_cast(regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) IS NOT NULL
        WHEN 'line' THEN contains(text, ':')
            OR try_cast(regexp_extract(text, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) IS NOT NULL
        WHEN 'time' THEN regexp_full_match(text, '([0-9]|[01][0-9]|2[0-3])(:([0-9]|[0-5][0-9])){2}')
        ELSE length(text) >= 8
    END) AS n_malformed
FROM checked LEFT JOIN cells ON cells.column_name = checked.column_name
GROUP BY 1, 2
