SELECT run_id, result_no, coalesce(model_name, 'unknown') AS model_name,
    left(replace(replace(coalesce(message, 'Unknown error'), chr(10), ' '), chr(13), ''), 500)
        AS error_message,
    if(isfinite(execution_time), round(execution_time::VARCHAR::DECIMAL(38, 20), 2), 0)::DOUBLE
        AS execution_seconds,
    row_number() OVER (PARTITION BY run_id ORDER BY result_no) AS error_no
FROM (SELECT DISTINCT * FROM run_results WHERE status = 'error')
