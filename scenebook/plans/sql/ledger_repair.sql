-- uses: stored_records
WITH movable AS (
    SELECT *, string_split(granule_id, '.') AS fields, try_strptime(fields[4], '%Y%jT%H%M%S') AS begins
    FROM stored_records
    WHERE len(fields) = 6 AND strftime(begins, '%Y%jT%H%M%S') = fields[4] AND year(begins) > 0 AND fields[2] <> ''
), filed AS (
    FROM movable
    QUALIFY row_number() OVER (PARTITION BY granule_id, source_granule_id, path_state, attempt
                               ORDER BY last_modified DESC, key) = 1
), judged AS (
    SELECT *, (path_state NOT IN ('SUCCESS', 'AWAITING') AND last_modified < max(last_modified)
               FILTER (path_state = 'SUCCESS') OVER (PARTITION BY granule_id, source_granule_id)) IS TRUE AS leftover
    FROM filed
), final AS (
    SELECT format('logs/state={}/platform={}/acquisition_date={}/granule_id={}/source_granule_id={}/attempt={}.json',
                  if(leftover, 'success', lower(path_state)), fields[2], strftime(begins, '%Y-%m-%d'), granule_id,
                  source_granule_id, attempt) AS target, key AS source_key
    FROM judged
    WHERE NOT (leftover AND path_state = 'SUBMITTED')
    QUALIFY row_number() OVER (
        PARTITION BY target
        ORDER BY list_position(['FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE', 'SUCCESS'], path_state)) = 1
)
SELECT target AS key, 'copy' AS action, source_key FROM final WHERE target <> source_key
UNION ALL
SELECT key, 'delete', NULL FROM movable WHERE key NOT IN (SELECT target FROM final)
