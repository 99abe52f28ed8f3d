WITH entries AS (
    SELECT process_execution_log_sk, process_step_id, model_name, entry.key, entry.value
    FROM execution_log, json_each(if(json_valid(source_obj), source_obj, NULL)::JSON) entry
    WHERE record_type = 'MODEL' AND regexp_matches(source_obj, '^\s*\{')
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY process_execution_log_sk, entry.key)
)
SELECT process_execution_log_sk, process_step_id, model_name, key AS source_key,
    value ->> 'type' AS source_type, value ->> 'name' AS source_name, value ->> 'node_id' AS node_id
FROM entries
