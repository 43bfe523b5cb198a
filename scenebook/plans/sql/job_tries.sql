-- uses: job_runs, watched_events
WITH listed AS (
    SELECT job_runs.job_id, generate_subscripts(detail.attempts, 1)::INT AS try_no, unnest(detail.attempts) AS run
    FROM job_runs JOIN watched_events USING (event_id)
)
SELECT job_id, try_no, run.container.containerInstanceArn AS host, run.container.exitCode AS exit_code,
       make_timestamptz(run.startedAt * 1000) AS started_at, make_timestamptz(run.stoppedAt * 1000) AS stopped_at,
       if(run.stoppedAt >= run.startedAt, run.stoppedAt - run.startedAt, NULL) AS run_ms,
       CASE WHEN exit_code = 0 THEN 'SUCCESS'
            WHEN exit_code IS NULL AND starts_with(run.statusReason, 'Host EC2') THEN 'FAILURE_RETRYABLE'
            ELSE 'FAILURE_NONRETRYABLE' END AS try_state
FROM listed
