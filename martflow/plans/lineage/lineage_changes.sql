WITH pairs AS (
    SELECT *, lag(parents) OVER (PARTITION BY node_id ORDER BY called_at, call_id) AS earlier
    FROM (SELECT DISTINCT call_id, run_id, node_id, called_at, depends_on AS parents FROM hook_calls
        WHERE hook = 'model_start' AND node_id IS NOT NULL AND depends_on IS NOT NULL)
)
SELECT call_id, parent_id, run_id, node_id, called_at,
    if(list_contains(parents, parent_id), 'added', 'removed') AS change_type
FROM (SELECT *, unnest(list_distinct(list_concat(parents, earlier))) AS parent_id FROM pairs)
WHERE list_contains(parents, parent_id) <> list_contains(earlier, parent_id)
