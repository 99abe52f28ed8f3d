WITH statements AS (
    SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds,
        least(coalesce(compilation_ms, 0) / 1e3, seconds) AS compiling
    FROM query_history
    QUALIFY 1 = row_number() OVER (PARTITION BY query_id ORDER BY start_time DESC, origin)
),
owners AS (
    SELECT query_id, arg_max(node_id, call_id) AS node_id
    FROM hook_calls
    WHERE hook = 'model_end' AND node_id IS NOT NULL
    GROUP BY query_id
)
SELECT node_id, warehouse_name, count(*) AS statements, sum(compiling) AS compile_seconds,
    sum(seconds - compiling) AS execute_seconds, sum(compiling) / sum(seconds) AS compile_share
FROM statements JOIN owners USING (query_id)
WHERE seconds > 0
GROUP BY node_id, warehouse_name
