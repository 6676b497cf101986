SELECT DISTINCT ON (instance_id, execution_id) *,
       (floor(epoch_us(end_time) / 1e6) - floor(epoch_us(start_time) / 1e6))::BIGINT AS duration_seconds
FROM etl_executions
ORDER BY instance_id, execution_id, polled_at DESC
