WITH entries AS (
    SELECT process_execution_log_sk, process_step_id, model_name, entry.key, entry.value
    FROM execution_log, json_each(if(json_valid(source_obj), source_obj, NULL)::JSON) entry
    WHERE record_type = 'MODEL' AND regexp_matches(source_obj, '^\s*\{')
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY process_execution_log_sk, entry.key)
)
SELECT process_step_id, value ->> 'type' AS dependency_type, count(*) AS dependency_count,
    row_number() OVER (
        PARTITION BY process_step_id ORDER BY count(*) DESC, dependency_type NULLS LAST
    ) AS run_position
FROM entries
GROUP BY process_step_id, dependency_type
