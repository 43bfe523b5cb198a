-- uses: queue_messages
WITH requests AS (
    SELECT * REPLACE (attempt + 1 AS attempt) FROM queue_messages WHERE reason IS NULL
)
SELECT queue, sent_at, message_id, granule_id, source_granule_id, attempt,
       replace(granule_id, '.', '-') || '_' || attempt AS job_name,
       'scene-main' AS job_queue, 'cloud-mask' AS job_definition,
       [{'name': 'OUTPUT_BUCKET', 'value': if(queue = 'retry', 'scene-output', 'scene-debug')},
        {'name': 'GRANULE_ID', 'value': granule_id},
        {'name': 'ATTEMPT', 'value': attempt::VARCHAR}]
       || if(debug_bucket <> '', [{'name': 'DEBUG_BUCKET', 'value': debug_bucket}], [])
       || if(source_granule_id <> '', [{'name': 'SOURCE_GRANULE_ID', 'value': source_granule_id}], []) AS environment
FROM requests
