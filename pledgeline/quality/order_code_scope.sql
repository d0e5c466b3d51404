-- uses: typed_orders
SELECT DISTINCT purchase_orders_id, tc_purchase_orders_id, num_bu, partition_date,
    if(whole, unit_text, NULL) AS code_bu, if(whole, num_mag, NULL) AS num_mag, num_cc,
    CASE WHEN partition_date < TIMESTAMP '2020-01-01' THEN 'old'
         WHEN whole IS NOT TRUE THEN 'no_code'
         WHEN num_bu IS DISTINCT FROM '001' THEN 'other_unit'
         WHEN store_text = 'OC-' THEN 'oc'
         WHEN starts_with(number_text, 'SIMU') THEN 'simu'
         WHEN starts_with(number_text, 'LS') THEN 'ls'
         WHEN store_text <> '380' THEN 'other_store'
         WHEN num_cc IS NULL THEN 'bad_number'
         ELSE 'in_scope' END AS scope
FROM (SELECT *, length(tc_purchase_orders_id) >= 8 AS whole FROM typed_orders)
