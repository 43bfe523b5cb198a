-- uses: stored_records
SELECT key, path_state, granule_id, source_granule_id, attempt, in_place, readable,
       CASE WHEN readable THEN content ->> '$.state' END AS logged_state,
       CASE WHEN readable AND json_type(content, '$.job_info.jobId') = 'VARCHAR'
            THEN content ->> '$.job_info.jobId' END AS job_id,
       last_modified
FROM stored_records
