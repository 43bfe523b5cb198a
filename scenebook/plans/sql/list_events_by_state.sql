-- uses: ledger_scan
SELECT granule_id, source_granule_id, path_state, list(attempt ORDER BY attempt) AS attempts, count(*) AS records,
       max(last_modified) AS last_modified
FROM ledger_scan
WHERE in_place
GROUP BY ALL
