WITH RECURSIVE edges AS (
    SELECT DISTINCT node_id, parent_id
    FROM (SELECT hook, node_id, unnest(depends_on) AS parent_id FROM hook_calls)
    WHERE hook = 'model_start' AND node_id IS NOT NULL AND parent_id IS NOT NULL
),
paths(node_id, ancestor_id, hops) USING KEY (node_id, ancestor_id) AS (
    SELECT node_id, parent_id, 1::BIGINT FROM edges
    UNION ALL
    SELECT DISTINCT p.node_id, e.parent_id, p.hops + 1
    FROM paths p
    JOIN edges e ON e.node_id = p.ancestor_id
    ANTI JOIN recurring.paths seen ON seen.node_id = p.node_id AND seen.ancestor_id = e.parent_id
)
SELECT * FROM paths WHERE node_id <> ancestor_id
