WITH RECURSIVE models AS (
    SELECT node_id, project_name, list_distinct(depends_on) AS parents FROM hook_calls
    WHERE hook = 'model_start' AND node_id IS NOT NULL AND depends_on IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY node_id ORDER BY called_at DESC, call_id DESC)
),
edges AS (SELECT node_id, unnest(parents) AS parent_id FROM models),
reached(source_id, node_id, hops) USING KEY (source_id, node_id) AS (
    SELECT parent_id, node_id, 1::BIGINT FROM edges WHERE starts_with(parent_id, 'source.')
    UNION ALL
    SELECT DISTINCT r.source_id, e.node_id, r.hops + 1
    FROM reached r
    JOIN edges e ON e.parent_id = r.node_id
    ANTI JOIN recurring.reached seen ON seen.source_id = r.source_id AND seen.node_id = e.node_id
)
SELECT source_id, count(*) FILTER (hops = 1) AS direct_models,
    count(*) FILTER (node_id <> source_id) AS affected_models,
    count(DISTINCT project_name) FILTER (node_id <> source_id) AS affected_projects,
    coalesce(max(hops) FILTER (node_id <> source_id), 0) AS max_hops
FROM reached JOIN models USING (node_id)
GROUP BY source_id
