WITH states AS (
    SELECT DISTINCT ON (purchase_orders_line_item_id, partition_date) *
    FROM oms_order_lines
    ORDER BY sku DESC NULLS LAST, tc_po_line_id DESC NULLS LAST
), runs AS (
    SELECT purchase_orders_line_item_id, sku, tc_po_line_id, min(partition_date) AS valid_from
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY purchase_orders_line_item_id ORDER BY partition_date)
            - row_number() OVER (PARTITION BY purchase_orders_line_item_id, sku, tc_po_line_id ORDER BY partition_date)
                AS run
        FROM states
    )
    GROUP BY purchase_orders_line_item_id, sku, tc_po_line_id, run
)
SELECT purchase_orders_line_item_id, (row_number() OVER history)::INT AS version_no, sku, tc_po_line_id,
    valid_from, lead(valid_from) OVER history AS valid_to
FROM runs
WINDOW history AS (PARTITION BY purchase_orders_line_item_id ORDER BY valid_from)
