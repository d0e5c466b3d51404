SELECT purchase_orders_id, tc_purchase_orders_id, num_bu,
    min(partition_date) OVER (PARTITION BY purchase_orders_id) AS first_seen, partition_date AS last_seen
FROM oms_orders
QUALIFY row_number() OVER (
    PARTITION BY purchase_orders_id
    ORDER BY partition_date DESC, tc_purchase_orders_id DESC NULLS LAST, num_bu DESC NULLS LAST
) = 1
