WITH queues AS (
    SELECT job_queue, unnest([5, 200, 10000]) AS threshold,
           count(*) FILTER (status IN ('SUBMITTED', 'PENDING', 'RUNNABLE', 'STARTING', 'RUNNING')) AS active_jobs
    FROM (SELECT job_queue, status FROM queue_jobs WHERE job_queue IS NOT NULL UNION ALL SELECT 'scene-main', NULL)
    GROUP BY job_queue
)
SELECT *, active_jobs < threshold AS below, greatest(threshold - active_jobs, 0) AS free_slots FROM queues
