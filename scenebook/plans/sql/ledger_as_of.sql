-- uses: past_entries, ledger_writes
SELECT granule_id, source_granule_id, path_state, attempt, state AS logged_state, put_id, put_at, job_info
FROM ledger_writes
WHERE ended_in IS NULL
