-- uses: job_runs, watched_events
WITH revisions AS (
    SELECT regexp_replace(detail.jobDefinition, ':[0-9]{1,9}$', '') AS definition,
           TRY_CAST(regexp_extract(detail.jobDefinition, ':([0-9]{1,9})$', 1) AS INT) AS revision,
           count(*) AS jobs,
           avg((state = 'FAILURE_RETRYABLE')::INT) AS retryable_share,
           avg((state = 'FAILURE_NONRETRYABLE')::INT) AS nonretryable_share,
           list(run_ms ORDER BY run_ms) FILTER (state = 'SUCCESS' AND run_ms IS NOT NULL) AS times
    FROM job_runs JOIN (SELECT event_id, detail FROM watched_events) USING (event_id)
    GROUP BY ALL
), timed AS (
    SELECT * EXCLUDE (times), times[(50 * len(times) + 99) // 100] AS p50_run_ms,
           times[(95 * len(times) + 99) // 100] AS p95_run_ms
    FROM revisions
)
SELECT this.*, prior.revision AS previous_revision,
       this.retryable_share - prior.retryable_share AS retryable_change,
       this.nonretryable_share - prior.nonretryable_share AS nonretryable_change,
       this.p50_run_ms / nullif(prior.p50_run_ms, 0) AS p50_ratio,
       this.p95_run_ms / nullif(prior.p95_run_ms, 0) AS p95_ratio
FROM timed this ASOF LEFT JOIN timed prior ON this.definition = prior.definition AND this.revision > prior.revision
