-- uses: put_entries, ledger_writes
SELECT moved.put_id, moved.granule_id, moved.source_granule_id, moved.attempt, moved.state AS logged_state,
       mover.put_id AS moved_by, replaced.put_id AS replaced_put_id, replaced.state AS replaced_state,
       moved.ended_in IS NULL AS survives
FROM ledger_writes AS moved
JOIN entries AS mover ON mover.turn = moved.written_in
LEFT JOIN entries AS replaced ON replaced.turn = moved.overwrites
WHERE moved.path_state <> moved.state
