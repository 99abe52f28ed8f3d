WITH RECURSIVE edges AS (
    SELECT DISTINCT node_id, parent_id
    FROM (SELECT hook, node_id, unnest(depends_on) AS parent_id FROM hook_calls)
    WHERE hook = 'model_start' AND node_id IS NOT NULL AND parent_id IS NOT NULL
),
nodes AS (
    SELECT run_id, model_name, 'model.' || project || '.' || model_name AS node_id,
        min(status) AS status
    FROM run_results
    JOIN (SELECT run_id, min(project_name) AS project FROM hook_calls GROUP BY ALL) USING (run_id)
    WHERE model_name IS NOT NULL AND status IN ('error', 'skipped')
    GROUP BY ALL
),
causes(run_id, node_id, failed_model, hops) USING KEY (run_id, node_id, failed_model) AS (
    SELECT run_id, node_id, model_name, 0::BIGINT FROM nodes WHERE status = 'error'
    UNION ALL
    SELECT DISTINCT c.run_id, e.node_id, c.failed_model, c.hops + 1
    FROM causes c
    JOIN edges e ON e.parent_id = c.node_id
    JOIN nodes n ON n.run_id = c.run_id AND n.node_id = e.node_id AND n.status = 'skipped'
    ANTI JOIN recurring.causes seen
        ON seen.run_id = c.run_id AND seen.node_id = e.node_id
        AND seen.failed_model = c.failed_model
)
SELECT run_id, model_name AS skipped_model, failed_model, hops
FROM nodes LEFT JOIN causes USING (run_id, node_id)
WHERE status = 'skipped'
