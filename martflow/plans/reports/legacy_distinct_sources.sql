WITH model_sources AS (
    SELECT process_execution_log_sk, process_step_id, model.key AS model_name,
        model.value AS sources
    FROM execution_log, json_each(if(json_valid(source_obj), source_obj, NULL)::JSON) model
    WHERE record_type IS NULL AND regexp_matches(source_obj, '^\s*\{') AND model.type = 'OBJECT'
),
entries AS (
    SELECT process_execution_log_sk, process_step_id, model_name, key AS source_key,
        value ->> 'type' AS source_type, value ->> 'name' AS source_name,
        value ->> 'node_id' AS node_id
    FROM model_sources, json_each(sources)
)
SELECT process_step_id,
    row_number() OVER (
        PARTITION BY process_step_id
        ORDER BY source_type NULLS LAST, source_name NULLS LAST, node_id NULLS LAST
    ) AS run_position,
    source_type, source_name, node_id
FROM entries
GROUP BY process_step_id, source_type, source_name, node_id
