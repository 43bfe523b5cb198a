-- uses: queue_messages
SELECT message_id, sent_at, failure_type, body, reason FROM queue_messages WHERE queue = 'retry' AND reason IS NOT NULL
