-- uses: ledger_current, scenes
SELECT format('logs/state={}/platform={}/acquisition_date={}/granule_id={}/source_granule_id={}/attempt={}.json',
              lower(path_state), platform, strftime(acquisition_date, '%Y-%m-%d'), granule_id, source_granule_id,
              attempt) AS key,
       put_id, logged_state,
       format('{{"granule_id":"{}","source_granule_id":"{}","attempt":{},"state":"{}","job_info":{}}}',
              granule_id, source_granule_id, attempt, logged_state,
              if(json_type(TRY_CAST(job_info AS JSON)) = 'OBJECT', job_info, 'null')) AS body
FROM ledger_current JOIN scenes USING (granule_id)
WHERE regexp_full_match(granule_id, '[\w.]+') AND regexp_full_match(source_granule_id, '[\w.]+') AND platform <> ''
  AND attempt <= 999999999
