-- uses: job_events_read
WITH events AS (
    SELECT DISTINCT ON (event_id) fields.*, detail, detail.container.environment AS variables
    FROM job_events_read AS fields JOIN job_events USING (event_id)
    WHERE watched
), named AS (
    SELECT *,
           [v.value FOR v IN variables IF v.name = 'GRANULE_ID'][-1] AS granule_id,
           [v.value FOR v IN variables IF v.name = 'SOURCE_GRANULE_ID'][-1] AS source_granule_id,
           [v.value FOR v IN variables IF v.name = 'ATTEMPT'][-1] AS attempt_text
    FROM events
), split AS (
    SELECT *, string_split(granule_id, '.') AS fields, try_strptime(fields[4], '%Y%jT%H%M%S') AS begins FROM named
)
SELECT *,
       CASE WHEN job_id IS NULL THEN 'no_job_id'
            WHEN granule_id IS NULL OR source_granule_id IS NULL OR attempt_text IS NULL THEN 'missing_variable'
            WHEN NOT regexp_full_match(attempt_text, '[0-9]{1,9}') THEN 'bad_attempt'
            WHEN (len(fields) = 6 AND strftime(begins, '%Y%jT%H%M%S') = fields[4] AND year(begins) > 0) IS NOT TRUE
                THEN 'bad_granule_id' END AS reason
FROM split
