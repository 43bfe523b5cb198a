-- uses: job_monitor
SELECT event_id, destination, replace(state, 'FAILURE_', '') AS failure_type, granule_id, source_granule_id, attempt,
       json_object('granule_id', granule_id, 'source_granule_id', source_granule_id,
                   'attempt', attempt, 'debug_bucket', NULL)::VARCHAR AS body
FROM job_monitor
WHERE destination IS NOT NULL
