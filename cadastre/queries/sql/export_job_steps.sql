SELECT instance_id, job_id, step_id, report, job_name, step_name, subsystem, command
FROM (
    SELECT *, 'package' AS report FROM steps_of_jobs
    WHERE runner = 'ssis' OR regexp_matches(lower(command), 'dtsx|ssisdb|\.ispac')
    UNION ALL
    SELECT *, 'tsql' FROM steps_of_jobs WHERE runner = 'tsql' AND length(rtrim(command, ' ')) > 10
    UNION ALL
    SELECT *, 'shell' FROM steps_of_jobs WHERE runner IN ('cmdexec', 'powershell'))
