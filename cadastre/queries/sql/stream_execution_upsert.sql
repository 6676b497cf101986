SELECT * EXCLUDE (duration_seconds), coalesce(status IN (1, 2, 5, 8), false) AS is_open FROM latest_polls
