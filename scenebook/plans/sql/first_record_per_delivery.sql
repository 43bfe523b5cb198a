-- uses: notification_records
SELECT delivery_id, receipt_id, message_id,
       count(*) OVER delivery - 1 AS skipped_messages,
       coalesce(len(records), 0) AS handled_objects,
       (coalesce(sum(len(records)) OVER delivery, 0) - handled_objects)::BIGINT AS skipped_objects
FROM notification_records
WINDOW delivery AS (PARTITION BY delivery_id)
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY delivery_pos, receipt_id) = 1
