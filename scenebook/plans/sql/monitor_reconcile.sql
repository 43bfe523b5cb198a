-- uses: job_runs, job_monitor, valid_puts, queue_messages
WITH logs AS (
    SELECT *, TRY_CAST(job_info AS JSON) ->> '$.jobId' AS job_id
    FROM valid_puts
    WHERE json_type(TRY_CAST(job_info AS JSON), '$.jobId') = 'VARCHAR'
), checked AS (
    SELECT job_id, granule_id, source_granule_id, attempt, state, destination,
           EXISTS (FROM logs
                   WHERE logs.job_id = job.job_id AND logs.granule_id = job.granule_id AND logs.state = job.state
                     AND logs.source_granule_id = job.source_granule_id AND logs.attempt = job.attempt) AS logged,
           CASE WHEN destination IS NOT NULL THEN EXISTS (
               FROM queue_messages AS sent
               WHERE queue = destination AND reason IS NULL AND sent.granule_id = job.granule_id
                 AND sent.source_granule_id = job.source_granule_id AND sent.attempt = job.attempt
                 AND abs(epoch_us(sent_at) - epoch_us(event_time)) <= 600000000) END AS routed
    FROM job_monitor AS job SEMI JOIN job_runs USING (event_id)
)
FROM checked WHERE NOT logged OR NOT routed
