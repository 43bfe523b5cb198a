-- uses: ledger_current, scenes
SELECT granule_id, source_granule_id, platform, tile, acquisition_date,
       arg_min(path_state, list_position(
           ['SUCCESS', 'FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE', 'AWAITING', 'SUBMITTED'], path_state)) AS status,
       count(*) AS records, count(*) FILTER (logged_state LIKE 'FAILURE%') AS failed_records,
       max(attempt) AS max_attempt
FROM ledger_current JOIN scenes USING (granule_id)
GROUP BY ALL
