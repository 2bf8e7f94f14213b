WITH outcomes AS (
    SELECT DISTINCT * FROM job_events WHERE run_state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT')),
marked AS (
    SELECT *, count(*) FILTER (run_state = 'SUCCEEDED') OVER in_order AS successes,
           min(event_time) FILTER (run_state = 'SUCCEEDED')
               OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_success
    FROM outcomes WINDOW in_order AS (PARTITION BY job_name ORDER BY event_time, event_id))
SELECT job_name, (row_number() OVER (PARTITION BY job_name ORDER BY successes))::INTEGER AS outage_no,
       min(event_time) AS began_at, count(*) AS failures,
       count(*) FILTER (run_state = 'TIMEOUT') AS timeouts, min(next_success) AS recovered_at
FROM marked WHERE run_state <> 'SUCCEEDED' GROUP BY job_name, successes
