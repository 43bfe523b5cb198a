-- uses: storable_entries, ledger_writes
WITH merged AS (FROM ledger_writes WHERE ended_in IS NULL), wanted AS (
    SELECT regexp_replace(stored_key, 'state=\w+', 'state=' || lower(path_state)) AS key, 'copy' AS action,
           stored_key AS from_key, NULL AS body
    FROM merged
    WHERE stored_key IS NOT NULL
    UNION ALL
    SELECT format('logs/state={}/platform={}/acquisition_date={}/granule_id={}/source_granule_id={}/attempt={}.json',
                  lower(path_state), platform, strftime(acquisition_date, '%Y-%m-%d'), granule_id, source_granule_id,
                  attempt),
           'put', NULL,
           format('{{"granule_id":"{}","source_granule_id":"{}","attempt":{},"state":"{}","job_info":{}}}',
                  granule_id, source_granule_id, attempt, logged_state,
                  if(json_type(TRY_CAST(job_info AS JSON)) = 'OBJECT', job_info, 'null'))
    FROM merged JOIN valid_puts USING (put_id, granule_id, source_granule_id, attempt)
    WHERE regexp_full_match(granule_id || '/' || source_granule_id, '[\w.]+/[\w.]+') AND platform <> ''
)
FROM wanted WHERE from_key IS DISTINCT FROM key
UNION ALL
SELECT key, 'delete', NULL, NULL FROM ledger_scan ANTI JOIN wanted USING (key) WHERE in_place
