-- uses: put_entries, ledger_writes
SELECT record.put_id, record.granule_id, record.source_granule_id, record.state, record.attempt,
       cleaner.put_id AS cleaned_by, cleaner.state AS cleaned_by_state, cleaner.put_at AS cleaned_at,
       record.is_failure AS migrated
FROM ledger_writes AS record JOIN entries AS cleaner ON cleaner.turn = record.cleaned_in
WHERE record.ended_in = record.cleaned_in
