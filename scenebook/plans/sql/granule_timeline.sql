-- uses: landed_granules, job_runs, valid_puts, queue_messages
WITH happenings AS (
    SELECT granule_id, source_granule_id, 'landing' AS kind, message_id AS entry_id, min(sent_at) AS happened_at,
           NULL::INT AS attempt, NULL::VARCHAR AS state
    FROM landed_granules GROUP BY granule_id, source_granule_id, message_id
    UNION ALL
    SELECT granule_id, source_granule_id, 'job', job_id, event_time, attempt, state FROM job_runs
    UNION ALL
    SELECT granule_id, source_granule_id, 'put', put_id::VARCHAR, put_at, attempt, state FROM valid_puts
    UNION ALL
    SELECT granule_id, source_granule_id, queue, message_id, sent_at, attempt, NULL
    FROM queue_messages WHERE reason IS NULL AND source_granule_id IS NOT NULL
)
SELECT granule_id, source_granule_id, row_number() OVER pair AS entry_no, kind, entry_id, happened_at, attempt, state,
       (epoch_us(happened_at) - epoch_us(lag(happened_at) OVER pair)) // 1000 AS gap_ms
FROM happenings
WINDOW pair AS (
    PARTITION BY granule_id, source_granule_id
    ORDER BY happened_at, list_position(['landing', 'job', 'put', 'dead_letter', 'retry'], kind), entry_id
)
