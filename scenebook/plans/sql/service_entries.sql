-- uses: job_intake, job_monitor
-- provides: entries
SELECT *, row_number() OVER (ORDER BY put_at, origin = 'monitor', origin_id) AS turn, true AS cleans
FROM (
    SELECT granule_id, source_granule_id, decision AS state, 0 AS attempt,
           'intake' AS origin, message_id AS origin_id, received_at AS put_at
    FROM job_intake
    WHERE decision <> 'DEFERRED'
    UNION ALL
    SELECT granule_id, source_granule_id, state, attempt, 'monitor', event_id, event_time FROM job_monitor
)
