-- uses: typed_allocations
SELECT DISTINCT purchase_orders_id, purchase_orders_line_item_id, created_dttm
FROM oms_order_lines
WHERE created_dttm IS NOT NULL AND NOT EXISTS (
    FROM typed_allocations
    WHERE order_id = purchase_orders_id AND line_id = purchase_orders_line_item_id AND a_invobjectid IS NOT NULL
        AND a_createddate >= created_dttm
        AND date_trunc('minute', a_createddate) <= date_trunc('minute', created_dttm) + INTERVAL 60 MINUTE
)
