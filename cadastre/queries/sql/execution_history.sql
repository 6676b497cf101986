SELECT instance_id, execution_id, folder_name, project_name, package_name, status,
       CASE WHEN status BETWEEN 1 AND 9
            THEN ['Created', 'Running', 'Canceled', 'Failed', 'Pending', 'Unexpected', 'Succeeded', 'Stopping',
                  'Completed'][status]
            ELSE 'Unknown' END AS status_desc,
       start_time, end_time, duration_seconds, executed_as_name
FROM latest_polls
QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY start_time DESC NULLS LAST, execution_id DESC) <= 200
