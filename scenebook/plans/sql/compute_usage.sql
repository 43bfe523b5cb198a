-- uses: job_runs, job_tries
WITH costs AS (
    SELECT (job_tries.stopped_at AT TIME ZONE 'UTC')::DATE AS day, split_part(granule_id, '.', 2) AS platform,
           job_id, try_state, job_tries.run_ms * vcpus / 3600000 AS hours
    FROM job_tries JOIN job_runs USING (job_id)
    WHERE job_tries.run_ms IS NOT NULL
)
SELECT day, platform, count(*) AS tries, count(DISTINCT job_id) AS jobs,
       sum(if(try_state = 'SUCCESS', hours, 0)) AS useful_hours,
       sum(if(try_state = 'FAILURE_RETRYABLE', hours, 0)) AS interrupted_hours,
       sum(if(try_state = 'FAILURE_NONRETRYABLE', hours, 0)) AS failed_hours,
       (interrupted_hours + failed_hours) / nullif(sum(hours), 0) AS lost_share
FROM costs
GROUP BY day, platform
