-- uses: job_monitor, watched_events
SELECT job_id, event_id, event_time, granule_id, source_granule_id, attempt, state, exit_code, status_reason,
       make_timestamptz(detail.createdAt * 1000) AS created_at,
       make_timestamptz(detail.startedAt * 1000) AS started_at,
       make_timestamptz(detail.stoppedAt * 1000) AS stopped_at,
       if(detail.startedAt >= detail.createdAt, detail.startedAt - detail.createdAt, NULL) AS wait_ms,
       if(detail.stoppedAt >= detail.startedAt, detail.stoppedAt - detail.startedAt, NULL) AS run_ms,
       coalesce(detail.container.vcpus, 1) AS vcpus, coalesce(detail.container.memory, 2000) AS memory_mb
FROM job_monitor JOIN (SELECT event_id, detail FROM watched_events) USING (event_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_time, event_id) = 1
