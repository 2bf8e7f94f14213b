SELECT DISTINCT * FROM job_events WHERE run_state IN ('FAILED', 'TIMEOUT')
