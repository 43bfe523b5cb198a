-- uses: notification_records
SELECT receipt_id, (pos - 1)::INT AS record_pos, message_id, sent_at, received_at,
       CASE WHEN json_type(record, '$.s3.bucket.name') = 'VARCHAR' THEN record ->> '$.s3.bucket.name' END AS bucket,
       CASE WHEN json_type(record, '$.s3.object.key') = 'VARCHAR' THEN record ->> '$.s3.object.key' END AS object_key,
       CASE WHEN json_type(record, '$.s3.object.size') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(record ->> '$.s3.object.size' AS BIGINT) END AS size_bytes
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS pos FROM notification_records)
