SELECT run_id, count(*) AS total_count,
    count(*) FILTER (status = 'success') AS success_count,
    count(*) FILTER (status = 'error') AS error_count,
    count(*) FILTER (status = 'skipped') AS skip_count,
    if(error_count > 0, 'FAILED', 'SUCCESS') AS job_status,
    string_agg(name, ',' ORDER BY result_no) AS all_models,
    coalesce(string_agg(name, ',' ORDER BY result_no) FILTER (status = 'error'), '')
        AS failed_models
FROM (SELECT DISTINCT *, coalesce(model_name, 'unknown') AS name FROM run_results)
GROUP BY run_id
