SELECT DISTINCT call_id, 'JOB_' || run_id AS process_step_id, 'JOB' AS record_type,
    'RUNNING' AS execution_status_name, 'N' AS execution_completed_ind,
    'DBT_JOB_RUN' AS execution_type_name, called_at AS execution_start_tmstp,
    project_name, target_database, coalesce(full_refresh, false) AS full_refresh,
    run_settings.target_name, run_settings.warehouse, run_settings.threads,
    'JOB_START' AS step_type, 'Job Started' AS title,
    strftime(called_at, '%Y-%m-%d %H:%M:%S.%g') AS event_timestamp
FROM hook_calls
WHERE hook = 'run_start'
