WITH RECURSIVE starts AS (
    SELECT * FROM hook_calls
    WHERE hook = 'model_start' AND node_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, node_id ORDER BY called_at DESC, call_id DESC)
),
ends AS (
    SELECT * FROM hook_calls
    WHERE hook = 'model_end' AND node_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, node_id ORDER BY called_at DESC, call_id DESC)
),
builds AS (
    SELECT run_id, node_id, s.depends_on,
        greatest(epoch_us(e.called_at) - epoch_us(s.called_at), 0) AS micros
    FROM starts s JOIN ends e USING (run_id, node_id)
),
edges AS (SELECT run_id, node_id, micros, unnest(depends_on) AS parent_id FROM builds),
upstream AS (
    SELECT run_id, node_id, parent_id FROM edges
    UNION
    SELECT u.run_id, u.node_id, e.parent_id
    FROM upstream u JOIN edges e ON e.run_id = u.run_id AND e.node_id = u.parent_id
),
chains AS (
    SELECT run_id, node_id, micros FROM builds
    WHERE run_id NOT IN (SELECT run_id FROM upstream WHERE node_id = parent_id)
    UNION
    SELECT e.run_id, e.node_id, c.micros + e.micros
    FROM chains c JOIN edges e ON e.run_id = c.run_id AND e.parent_id = c.node_id
)
SELECT *
FROM (SELECT run_id, count(*) AS build_count, sum(micros)::BIGINT AS total_micros
    FROM builds GROUP BY run_id)
LEFT JOIN (SELECT run_id, max(micros) AS critical_micros,
    first(node_id ORDER BY micros DESC, node_id) AS last_node_id
    FROM chains GROUP BY run_id) USING (run_id)
