-- uses: merge_entries, ledger_writes
SELECT granule_id, source_granule_id, path_state, attempt, logged_state, put_id, stored_key
FROM ledger_writes
WHERE ended_in IS NULL
