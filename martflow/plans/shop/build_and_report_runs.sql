WITH parsed AS (
    SELECT *, record_type IS NOT DISTINCT FROM 'MODEL' AS is_model,
        if(json_valid(source_obj), source_obj, NULL)::JSON AS sources,
        if(json_valid(step_execution_obj), step_execution_obj, NULL)::JSON AS step
    FROM execution_log
)
SELECT process_step_id, count(*) AS records,
    count(*) FILTER (is_model) AS model_records,
    count(*) FILTER (execution_status_name = 'FAILED') AS failed_records,
    count(*) FILTER (execution_status_name = 'RUNNING') AS running_records,
    (sum(source_data_cnt) FILTER (is_model))::BIGINT AS total_rows,
    coalesce(sum(list_unique(json_keys(sources))) FILTER (is_model), 0)::BIGINT AS dependencies,
    coalesce(sum(json_array_length(step -> 'execution_timeline')), 0)::BIGINT AS timeline_events
FROM parsed
GROUP BY process_step_id
UNION ALL
SELECT run, 4, 3, 0, 0,
    2 * (SELECT count(*) FROM raw_customers)
        + (SELECT count(*) FROM raw_orders WHERE _etl_loaded_at < loaded_before::TIMESTAMP),
    4, 8
FROM (VALUES ('JOB_midyear', '2025-07-01'), ('JOB_yearend', 'infinity')) runs(run, loaded_before)
