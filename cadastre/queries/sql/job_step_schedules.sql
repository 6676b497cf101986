SELECT instance_id, job_id, coalesce(t.step_id, 0) AS step_id, coalesce(s.schedule_id, 0) AS schedule_id,
       j.name AS job_name, j.enabled AS job_enabled, description AS job_description, category, step_name, subsystem,
       command AS step_command, database_name, output_file_name, s.name AS schedule_name,
       s.enabled AS schedule_enabled, freq_type,
       coalesce(MAP {1: 'Once', 4: 'Daily', 8: 'Weekly', 16: 'Monthly', 32: 'Monthly-relative', 64: 'Agent start',
                     128: 'Idle'}[freq_type], freq_type::VARCHAR) AS frequency,
       freq_interval, freq_subday_type, freq_subday_interval, active_start_time
FROM agent_jobs j
LEFT JOIN steps_of_jobs t USING (instance_id, job_id)
LEFT JOIN (SELECT instance_id, job_id, unnest(schedules, recursive := true) FROM agent_jobs) s
    USING (instance_id, job_id)
