WITH model_sources AS (
    SELECT process_execution_log_sk, process_step_id, model.key AS model_name,
        model.value AS sources
    FROM execution_log, json_each(if(json_valid(source_obj), source_obj, NULL)::JSON) model
    WHERE record_type IS NULL AND regexp_matches(source_obj, '^\s*\{') AND model.type = 'OBJECT'
)
SELECT process_execution_log_sk, process_step_id, model_name,
    coalesce(array_to_string(list_sort(json_keys(sources)), ','), '') AS source_keys,
    len(json_keys(sources)) AS source_count
FROM model_sources
