-- uses: resubmissions, job_runs
SELECT message_id, message.granule_id, message.source_granule_id, message.attempt, sent_at, job_id, state,
       (epoch_us(created_at) - epoch_us(sent_at)) // 1000 AS delay_ms
FROM resubmissions AS message LEFT JOIN job_runs AS job
    ON job.granule_id = message.granule_id AND job.source_granule_id = message.source_granule_id
   AND job.attempt = message.attempt AND created_at >= sent_at
WHERE queue = 'retry'
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY created_at, job_id) = 1
