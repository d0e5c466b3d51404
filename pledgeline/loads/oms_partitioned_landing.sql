SELECT table_name, partition_date::DATE AS partition_day, count(*) AS n_rows, count(DISTINCT content) AS n_distinct
FROM (
    SELECT 'oms_allocations' AS table_name, partition_date, to_json(t)::VARCHAR AS content FROM oms_allocations t
    UNION ALL SELECT 'oms_order_lines', partition_date, to_json(t)::VARCHAR FROM oms_order_lines t
    UNION ALL SELECT 'oms_orders', partition_date, to_json(t)::VARCHAR FROM oms_orders t
)
WHERE partition_date >= TIMESTAMP '2020-01-01'
GROUP BY ALL
