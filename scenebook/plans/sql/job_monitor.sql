-- uses: watched_events
SELECT event_id, event_time, job_id, granule_id, source_granule_id, TRY_CAST(attempt_text AS INT) AS attempt,
       exit_code, status_reason, tries, max_tries,
       CASE WHEN exit_code = 0 THEN 'SUCCESS'
            WHEN exit_code IS NULL AND starts_with(status_reason, 'Host EC2') THEN 'FAILURE_RETRYABLE'
            ELSE 'FAILURE_NONRETRYABLE' END AS state,
       CASE WHEN state = 'FAILURE_NONRETRYABLE' THEN 'dead_letter'
            WHEN state = 'FAILURE_RETRYABLE' AND tries = max_tries THEN 'retry' END AS destination
FROM watched_events
WHERE reason IS NULL
