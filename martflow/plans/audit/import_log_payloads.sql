SELECT record_type, payload,
    CASE WHEN text IS NULL THEN 'missing'
        WHEN NOT json_valid(text) THEN 'invalid'
        WHEN json_type(text) = 'NULL' THEN 'json_null'
        WHEN json_type(text) IN ('OBJECT', 'ARRAY') THEN lower(json_type(text))
        ELSE 'scalar' END AS shape,
    count(*) AS row_count
FROM execution_log
UNPIVOT INCLUDE NULLS (text FOR payload IN (source_obj, destination_obj, process_config_obj,
    error_message_obj, step_execution_obj, destination_data_cnt_obj))
GROUP BY ALL
