-- uses: event_log_lookup, stored_records
WITH found AS (
    SELECT request_id, content -> '$.job_info' AS job
    FROM event_log_lookup JOIN stored_records USING (key)
    WHERE answer = 'found'
), details AS (
    SELECT request_id,
           if(json_type(job, '$.jobId') = 'VARCHAR', job ->> '$.jobId', NULL) AS job_id,
           TRY_CAST(if(json_type(job, '$.container.exitCode') LIKE '%BIGINT',
                       job ->> '$.container.exitCode', NULL) AS INT) AS exit_code,
           if(json_type(job, '$.statusReason') = 'VARCHAR', job ->> '$.statusReason', '') AS status_reason,
           coalesce(json_array_length(job, '$.attempts'), 0)::INT AS tries,
           if(json_type(job, '$.retryStrategy.attempts') LIKE '%BIGINT', job ->> '$.retryStrategy.attempts', '1')::INT
               AS max_tries,
           CASE WHEN exit_code = 0 THEN 'SUCCESS'
                WHEN exit_code IS NULL AND starts_with(status_reason, 'Host EC2') THEN 'FAILURE_RETRYABLE'
                ELSE 'FAILURE_NONRETRYABLE' END AS job_state
    FROM found
    WHERE len(json_keys(job)) > 0
)
SELECT request_id, job_state IS NOT NULL AS has_details, job_id, exit_code, status_reason, tries, max_tries, job_state
FROM found LEFT JOIN details USING (request_id)
