SELECT DISTINCT event_id, event_time, detail.jobId AS job_id, detail.jobQueue AS job_queue, detail.status,
       coalesce(len(detail.attempts), 0)::INT AS tries,
       list_position(['SUBMITTED', 'PENDING', 'RUNNABLE', 'STARTING', 'RUNNING', 'FAILED', 'SUCCEEDED'],
                     detail.status) AS place
FROM job_events
WHERE source = 'aws.batch' AND job_id IS NOT NULL AND place > 0
