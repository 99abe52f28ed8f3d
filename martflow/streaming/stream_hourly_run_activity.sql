SELECT project_name, date_trunc('hour', called_at) AS hour_start,
    count(*) FILTER (hook = 'run_start') AS runs_started,
    count(*) FILTER (hook = 'model_start') AS models_started,
    count(*) FILTER (hook = 'model_end') AS models_completed,
    coalesce(sum(model_rows) FILTER (hook = 'model_end'), 0)::BIGINT AS rows_built
FROM (SELECT DISTINCT * FROM hook_calls)
GROUP BY ALL
