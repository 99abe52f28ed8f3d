SELECT job.process_execution_log_sk AS job_sk, model.process_execution_log_sk AS model_sk,
    job.process_step_id AS job_id, job.execution_status_name AS job_status,
    job.execution_start_tmstp AS job_start, job.execution_end_tmstp AS job_end,
    model.model_name, model.execution_status_name AS model_status,
    model.source_data_cnt AS model_row_count, model.execution_type_name AS execution_type
FROM execution_log job
LEFT JOIN execution_log model
    ON model.process_step_id = job.process_step_id AND model.record_type = 'MODEL'
WHERE job.record_type = 'JOB'
