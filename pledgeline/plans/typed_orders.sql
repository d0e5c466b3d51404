-- Order headers with the parts of their code.
SELECT *,
    tc_purchase_orders_id[1:3] AS unit_text,
    tc_purchase_orders_id[5:7] AS store_text,
    tc_purchase_orders_id[9:] AS number_text,
    try_cast(regexp_extract(store_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS num_mag,
    try_cast(regexp_extract(number_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS num_cc
FROM oms_orders
