WITH messages AS (
    SELECT 'landing_messages' AS queue_name, min(sent_at) AS sent_at FROM landing_messages GROUP BY message_id
    UNION ALL SELECT 'retry_messages', min(sent_at) FROM retry_messages GROUP BY message_id
    UNION ALL SELECT 'dead_letters', min(sent_at) FROM dead_letters GROUP BY message_id
    UNION ALL SELECT unnest(['landing_messages', 'retry_messages', 'dead_letters']), NULL
)
SELECT queue_name, count(*) FILTER (NOT is_kept) AS expired, count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND sent_at < TIMESTAMPTZ '2025-03-19 00:00:00+00') AS expiring,
       min(sent_at) FILTER (is_kept) AS oldest_kept
FROM (SELECT *, sent_at >= TIMESTAMPTZ '2025-03-18 00:00:00+00' AS is_kept FROM messages)
GROUP BY queue_name
