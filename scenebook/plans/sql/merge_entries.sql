-- uses: ledger_scan, valid_puts
-- provides: entries
SELECT granule_id, source_granule_id, path_state AS state, attempt, logged_state, NULL::BIGINT AS put_id,
       key AS stored_key, -row_number() OVER (ORDER BY key) AS turn, false AS cleans
FROM ledger_scan
WHERE in_place
UNION ALL
SELECT granule_id, source_granule_id, state, attempt, state, put_id, NULL, turn, true FROM valid_puts
