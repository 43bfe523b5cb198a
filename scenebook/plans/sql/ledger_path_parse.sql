WITH matched AS (
    SELECT key, unnest(regexp_extract(key,
        '^logs/state=(success|failure_retryable|failure_nonretryable|awaiting|submitted)/platform=(\w+)'
        || '/acquisition_date=([0-9-]+)/granule_id=([\w.]+)/source_granule_id=([\w.]+)/attempt=([0-9]{1,9})\.json$',
        ['state', 'platform', 'acquired', 'granule_id', 'source_granule_id', 'number']))
    FROM ledger_objects
), records AS (
    SELECT *, upper(state) AS path_state, TRY_CAST(number AS INT) AS attempt,
           string_split(granule_id, '.') AS fields, try_strptime(fields[4], '%Y%jT%H%M%S') AS begins,
           (len(fields) = 6 AND strftime(begins, '%Y%jT%H%M%S') = fields[4] AND year(begins) > 0
            AND platform = fields[2] AND acquired = strftime(begins, '%Y-%m-%d')
            AND number = attempt::VARCHAR) IS TRUE AS in_place
    FROM matched
    WHERE state <> ''
)
SELECT key,
       CASE WHEN path_state IS NOT NULL THEN 'record'
            WHEN regexp_matches(key, '(^|/)attempt=[0-9]+\.json$') THEN 'bad_path' ELSE 'ignored' END AS verdict,
       path_state, granule_id, source_granule_id, attempt, in_place
FROM ledger_objects LEFT JOIN records USING (key)
