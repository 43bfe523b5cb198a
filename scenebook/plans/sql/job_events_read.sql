SELECT event_id, event_time, detail_type, detail.jobId AS job_id, detail.jobQueue AS job_queue, detail.status,
       detail.container.exitCode AS exit_code, coalesce(detail.statusReason, '') AS status_reason,
       coalesce(len(detail.attempts), 0)::INT AS tries, coalesce(detail.retryStrategy.attempts, 1) AS max_tries,
       (source = 'aws.batch' AND detail.jobQueue = 'scene-main' AND contains(detail.jobDefinition, 'cloud-mask')
        AND detail.status IN ('FAILED', 'SUCCEEDED')) IS TRUE AS watched
FROM job_events
