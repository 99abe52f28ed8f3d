WITH RECURSIVE models AS (
    SELECT node_id, project_name, list_distinct(depends_on) AS parents FROM hook_calls
    WHERE hook = 'model_start' AND node_id IS NOT NULL AND depends_on IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY node_id ORDER BY called_at DESC, call_id DESC)
),
edges AS (SELECT node_id, unnest(parents) AS parent_id FROM models),
upstream AS (
    FROM edges
    UNION
    SELECT u.node_id, e.parent_id FROM upstream u JOIN edges e ON e.node_id = u.parent_id
),
blocked AS (
    SELECT node_id FROM upstream
    WHERE parent_id IN (SELECT node_id FROM upstream WHERE node_id = parent_id)
),
depths AS (
    SELECT node_id, 1::BIGINT AS depth FROM models ANTI JOIN blocked USING (node_id)
    UNION
    SELECT e.node_id, depth + 1
    FROM depths d JOIN edges e ON e.parent_id = d.node_id
    ANTI JOIN blocked b ON b.node_id = e.node_id
)
SELECT node_id, len(parents) AS parent_count, max(depth) AS build_level
FROM models LEFT JOIN depths USING (node_id)
GROUP BY ALL
