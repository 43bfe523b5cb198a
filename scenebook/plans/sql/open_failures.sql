-- uses: ledger_current, scenes
SELECT granule_id, source_granule_id, path_state, attempt, put_at, platform, acquisition_date,
       if(json_type(job, '$.jobId') = 'VARCHAR', job ->> '$.jobId', NULL) AS job_id,
       TRY_CAST(if(json_type(job, '$.container.exitCode') LIKE '%BIGINT', job ->> '$.container.exitCode', NULL) AS INT)
           AS exit_code,
       if(json_type(job, '$.statusReason') = 'VARCHAR', job ->> '$.statusReason', '') AS status_reason
FROM (SELECT *, TRY_CAST(job_info AS JSON) AS job FROM ledger_current) JOIN scenes USING (granule_id)
WHERE path_state LIKE 'FAILURE%'
