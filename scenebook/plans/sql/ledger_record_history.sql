-- uses: put_entries, ledger_writes
SELECT record.put_id, path_state, record.granule_id, record.source_granule_id, record.attempt,
       record.state AS logged_state, writer.put_at AS valid_from, ender.put_at AS valid_to, ender.put_id AS ended_by
FROM ledger_writes AS record
JOIN entries AS writer ON writer.turn = written_in
LEFT JOIN entries AS ender ON ender.turn = ended_in
WHERE ended_in IS DISTINCT FROM written_in
