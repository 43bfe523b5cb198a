-- uses: landed_granules, valid_puts
WITH landings AS (
    SELECT granule_id, source_granule_id, max(sent_at) AS last_sent_at, count(DISTINCT message_id) AS messages
    FROM landed_granules
    GROUP BY ALL
)
SELECT granule_id, source_granule_id, last_sent_at, messages, count(put_id) > 0 AS known_before
FROM landings LEFT JOIN valid_puts USING (granule_id, source_granule_id)
GROUP BY ALL
HAVING count(*) FILTER (put_at >= last_sent_at) = 0
