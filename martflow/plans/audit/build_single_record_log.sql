WITH jobs AS (
    SELECT * FROM execution_log
    WHERE record_type = 'JOB'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY process_step_id
        ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
            process_execution_log_sk DESC)
),
models AS (
    SELECT * FROM execution_log
    WHERE record_type = 'MODEL'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY process_step_id, model_name
        ORDER BY coalesce(update_tmstp, insert_tmstp) DESC, insert_tmstp DESC,
            process_execution_log_sk DESC)
),
listed AS (
    SELECT process_step_id, model_name AS name, execution_status_name AS status,
        execution_start_tmstp AS started,
        list_unique(json_keys(if(json_valid(source_obj), source_obj, NULL)::JSON)) AS entries
    FROM models
    UNION
    SELECT 'JOB_' || run_id, r.model_name, 'SKIPPED', NULL, 0
    FROM run_results r
    ANTI JOIN models m ON process_step_id = 'JOB_' || run_id AND m.model_name = r.model_name
    WHERE status = 'skipped'
)
SELECT process_step_id, execution_status_name, count(name) AS total_models,
    count(name) FILTER (status = 'SUCCESS') AS success,
    count(name) FILTER (status = 'FAILED') AS failed,
    count(name) FILTER (status = 'SKIPPED') AS skipped,
    coalesce(string_agg(name || '=' || status, ',' ORDER BY started NULLS LAST, name), '')
        AS models,
    coalesce(sum(entries) FILTER (name IS NOT NULL), 0)::BIGINT AS source_entries
FROM jobs LEFT JOIN listed USING (process_step_id)
GROUP BY ALL
