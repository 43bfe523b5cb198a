-- uses: service_entries, ledger_writes
SELECT granule_id, source_granule_id, path_state, attempt, state AS logged_state, origin, origin_id, put_at
FROM ledger_writes
WHERE ended_in IS NULL
