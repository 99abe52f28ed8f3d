SELECT DISTINCT run_id, result_no, coalesce(model_name, 'unknown') AS model_name,
    CASE WHEN status IS NULL THEN 'UNKNOWN' WHEN status = 'error' THEN 'FAILED'
        ELSE upper(status) END AS status,
    if(isfinite(execution_time), round(execution_time::VARCHAR::DECIMAL(38, 20), 2), 0)::DOUBLE
        AS execution_seconds
FROM run_results
