SELECT DISTINCT call_id, 'JOB_' || run_id AS process_step_id, model_name,
    'RUNNING' AS execution_status_name, called_at AS execution_start_tmstp,
    query_id AS query_id_start, coalesce(materialization, 'view') AS materialization,
    CASE coalesce(materialization, 'view')
        WHEN 'incremental' THEN if(full_refresh, 'TRUNCATE_FULL_LOAD', 'INCREMENTAL_LOAD')
        WHEN 'table' THEN 'TRUNCATE_FULL_LOAD'
        WHEN 'view' THEN 'VIEW_REFRESH'
        WHEN 'ephemeral' THEN 'CTE_EPHEMERAL'
        ELSE 'FULL_LOAD'
    END AS execution_type_name,
    target_database || '.' || target_schema || '.' || target_table AS full_name,
    'Model Started: ' || model_name AS title,
    strftime(called_at, '%Y-%m-%d %H:%M:%S.%g') AS event_timestamp
FROM hook_calls
WHERE hook = 'model_start' AND model_name IS NOT NULL
