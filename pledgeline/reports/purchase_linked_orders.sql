-- uses: typed_allocations
WITH RECURSIVE shares AS (
    SELECT DISTINCT order_id, a_invobjectid AS purchase
    FROM typed_allocations
    WHERE starts_with(a_invobjectid, 'OA') AND order_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.order_id, other.order_id AS linked FROM shares one JOIN shares other USING (purchase)
), reachable(origin, order_id) AS (
    SELECT order_id, order_id FROM shares
    UNION
    SELECT origin, linked FROM reachable JOIN links USING (order_id) WHERE linked > origin
), members AS (
    SELECT order_id, min(origin) AS group_id FROM reachable GROUP BY order_id
), sizes AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders, count(DISTINCT purchase) AS group_purchases
    FROM members JOIN shares USING (order_id)
    GROUP BY group_id
)
FROM members JOIN sizes USING (group_id)
