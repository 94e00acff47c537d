SELECT name, count(*) AS runs, count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (run_state = 'FAILED') AS failed,
       avg(floor(epoch(query_start_time)) - floor(epoch(scheduled_time))) AS mean_wait_seconds,
       max(floor(epoch(completed_time)) - floor(epoch(query_start_time)))::BIGINT AS max_run_seconds,
       max(scheduled_time) FILTER (run_state = 'FAILED') AS last_failed,
       first(error_message ORDER BY scheduled_time DESC NULLS LAST, error_message DESC NULLS LAST)
           FILTER (run_state = 'FAILED') AS last_error
FROM (SELECT DISTINCT * FROM task_history)
GROUP BY name
