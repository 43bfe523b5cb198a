-- uses: job_runs
WITH jobs AS (
    FROM job_runs WHERE created_at < stopped_at
)
SELECT job.job_id, granule_id, source_granule_id, attempt, job.created_at, count(*) AS overlapping,
       last(earlier.job_id ORDER BY earlier.stopped_at, earlier.job_id) AS duplicate_of
FROM jobs AS job JOIN jobs AS earlier USING (granule_id, source_granule_id, attempt)
WHERE (earlier.created_at, earlier.job_id) < (job.created_at, job.job_id) AND earlier.stopped_at > job.created_at
GROUP BY ALL
