SELECT 10000 - count(*) AS slots
FROM queue_jobs
WHERE job_queue = 'scene-main' AND status IN ('SUBMITTED', 'PENDING', 'RUNNABLE', 'STARTING', 'RUNNING')
