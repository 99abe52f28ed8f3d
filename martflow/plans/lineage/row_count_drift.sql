WITH builds AS (
    SELECT * FROM hook_calls
    WHERE hook = 'model_end' AND node_id IS NOT NULL AND model_rows IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, node_id ORDER BY called_at DESC, call_id DESC)
)
SELECT run_id, node_id, target_database, called_at, model_rows,
    lag(run_id) OVER history AS previous_run_id, lag(model_rows) OVER history AS previous_rows,
    CASE WHEN model_rows > 2 * previous_rows::HUGEINT THEN 'grew'
        WHEN 2 * model_rows::HUGEINT < previous_rows THEN 'shrank' END AS drift
FROM builds
WINDOW history AS (PARTITION BY node_id, target_database ORDER BY called_at, call_id)
QUALIFY drift IS NOT NULL
