SELECT *, lower(rtrim(subsystem, ' ')) AS runner
FROM (SELECT instance_id, job_id, name AS job_name, unnest(steps, recursive := true) FROM agent_jobs)
