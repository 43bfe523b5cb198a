-- uses: job_monitor
SELECT event_id, granule_id, source_granule_id, attempt, replace(granule_id, '.', '-') || '_' || attempt AS job_name,
       'scene-main' AS job_queue, 'cloud-mask' AS job_definition,
       [{'name': 'OUTPUT_BUCKET', 'value': 'scene-output'},
        {'name': 'GRANULE_ID', 'value': granule_id},
        {'name': 'ATTEMPT', 'value': attempt::VARCHAR}]
       || if(source_granule_id <> '', [{'name': 'SOURCE_GRANULE_ID', 'value': source_granule_id}], []) AS environment
FROM (SELECT * REPLACE (attempt + 1 AS attempt) FROM job_monitor WHERE destination = 'retry')
