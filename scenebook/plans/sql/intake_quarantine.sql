-- uses: notification_records, notifications_flatten, landed_granules
SELECT receipt_id, NULL::INT AS record_pos, message_id, 'bad_body' AS reason, NULL::VARCHAR AS object_key, body
FROM notification_records
WHERE records IS NULL
UNION ALL
SELECT receipt_id, record_pos, message_id,
       CASE WHEN bucket IS NULL OR object_key IS NULL THEN 'bad_record' ELSE 'bad_key' END, object_key, body
FROM notifications_flatten
ANTI JOIN landed_granules USING (receipt_id, record_pos)
JOIN landing_messages USING (receipt_id, message_id)
