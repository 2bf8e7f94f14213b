WITH runs AS (
    SELECT job_name, job_run_id, min(event_time) FILTER (run_state = 'RUNNING') AS started_at,
           max(event_time) FILTER (is_end) AS ended_at,
           last(run_state ORDER BY event_time, event_id) FILTER (is_end) AS end_state
    FROM (SELECT *, run_state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED') AS is_end
          FROM job_events)
    GROUP BY ALL)
SELECT job_name, job_run_id, started_at, ended_at, coalesce(end_state, 'UNFINISHED') AS outcome,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
FROM runs
