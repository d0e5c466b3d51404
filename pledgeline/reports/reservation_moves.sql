-- uses: distinct_allocations
WITH timelines AS (
    SELECT order_id, line_id, list(a_invobjectid ORDER BY a_createddate, a_invobjectid) AS objects,
        min(a_createddate) AS first_at, max(a_createddate) AS last_at
    FROM distinct_allocations
    WHERE a_createddate IS NOT NULL AND a_invobjectid IS NOT NULL
    GROUP BY order_id, line_id
)
SELECT order_id, line_id, len([i FOR i IN range(1, len(objects)) IF objects[i] <> objects[i + 1]]) AS n_moves,
    len(list_distinct(objects)) AS n_objects, objects[1] AS first_object, first_at, objects[-1] AS last_object, last_at
FROM timelines
WHERE len(list_distinct(objects)) > 1
