-- uses: queue_messages, valid_puts
WITH backlog AS (
    SELECT granule_id, source_granule_id, count(*) AS messages, min(sent_at) AS first_sent_at,
           max(sent_at) AS last_sent_at, max(attempt) AS max_attempt
    FROM queue_messages
    WHERE queue = 'dead_letter' AND reason IS NULL AND source_granule_id IS NOT NULL
    GROUP BY ALL
)
SELECT backlog.*, min(put_at) FILTER (state = 'SUCCESS' AND put_at > last_sent_at) AS settled_at
FROM backlog LEFT JOIN valid_puts USING (granule_id, source_granule_id)
GROUP BY ALL
