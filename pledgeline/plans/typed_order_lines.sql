-- Order-line snapshots with line number and article read as integers.
SELECT * EXCLUDE (parts),
    try_cast(
        if(parts.sign = '-', -1, 1) * (try_cast(parts.whole AS HUGEINT) + (parts.tenths >= '5')::INT) AS BIGINT
    ) AS num_lig_cc,
    try_cast(regexp_extract(sku, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS num_art
FROM (
    SELECT *,
        regexp_extract(tc_po_line_id, '^ *([+-]?)([0-9]+)(?:\.([0-9])[0-9]*)? *$', ['sign', 'whole', 'tenths']) AS parts
    FROM oms_order_lines
)
