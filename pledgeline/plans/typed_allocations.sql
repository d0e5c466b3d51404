-- Allocations with their id text read as integers.
SELECT *,
    try_cast(regexp_extract(a_orderid, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS order_id,
    try_cast(regexp_extract(a_orderlineid, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS line_id
FROM oms_allocations
