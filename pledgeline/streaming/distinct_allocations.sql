-- uses: typed_allocations
SELECT DISTINCT order_id, line_id, a_createddate, a_invobjectid
FROM typed_allocations
WHERE order_id IS NOT NULL AND line_id IS NOT NULL
