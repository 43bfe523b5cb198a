-- uses: ledger_scan
SELECT request_id, CASE readable WHEN true THEN 'found' WHEN false THEN 'unreadable' ELSE 'missing' END AS answer,
       key, path_state, logged_state, job_id
FROM lookup_requests LEFT JOIN (FROM ledger_scan WHERE in_place) USING (granule_id, source_granule_id, attempt)
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY list_position(
        ['SUCCESS', 'FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE', 'AWAITING', 'SUBMITTED'], path_state)
) = 1
