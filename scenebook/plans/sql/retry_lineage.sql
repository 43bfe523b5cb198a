-- uses: job_runs
WITH RECURSIVE parents AS MATERIALIZED (
    SELECT job.job_id, job.attempt, coalesce(job.run_ms, 0) AS run_ms,
           last(parent.job_id ORDER BY parent.stopped_at, parent.job_id) AS parent_job_id
    FROM job_runs AS job LEFT JOIN (FROM job_runs WHERE state <> 'SUCCESS') AS parent
        ON parent.granule_id = job.granule_id AND parent.source_granule_id = job.source_granule_id
       AND parent.attempt = job.attempt - 1 AND parent.stopped_at <= job.created_at
    GROUP BY ALL
), chains AS (
    SELECT job_id, attempt, parent_job_id, job_id AS root_job_id, 0 AS depth, run_ms AS chain_run_ms
    FROM parents
    WHERE parent_job_id IS NULL
    UNION ALL
    SELECT child.job_id, child.attempt, child.parent_job_id, root_job_id, depth + 1, chain_run_ms + child.run_ms
    FROM parents AS child JOIN chains ON chains.job_id = child.parent_job_id
)
FROM chains
