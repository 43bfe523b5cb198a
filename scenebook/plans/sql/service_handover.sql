-- uses: job_intake, job_monitor, resubmissions
WITH items AS (
    SELECT 'intake' AS job, message_id AS item_id, granule_id, source_granule_id, 0 AS attempt, decision AS result,
           NULL AS destination, received_at AS came_at
    FROM job_intake
    UNION ALL
    SELECT 'monitor', event_id, granule_id, source_granule_id, attempt, state, destination, event_time FROM job_monitor
    UNION ALL
    SELECT 'requeue', message_id, granule_id, source_granule_id, attempt, 'SUBMITTED', NULL, sent_at
    FROM resubmissions
    WHERE queue = 'retry'
)
SELECT * EXCLUDE (came_at), if(came_at < TIMESTAMPTZ '2025-03-23 00:00:00+00', 'batch', 'stream') AS done_by FROM items
