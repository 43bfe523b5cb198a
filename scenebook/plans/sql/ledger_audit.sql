-- uses: ledger_path_parse, stored_records
WITH findings AS (
    SELECT key, 'bad_path' AS finding FROM ledger_path_parse WHERE verdict = 'bad_path'
    UNION ALL SELECT key, 'misfiled' FROM stored_records WHERE NOT in_place
    UNION ALL SELECT key, 'unreadable' FROM stored_records WHERE NOT readable
    UNION ALL SELECT key, 'id_mismatch' FROM stored_records
    WHERE readable AND [content ->> '$.granule_id', content ->> '$.source_granule_id', content ->> '$.attempt']
                       <> [granule_id, source_granule_id, attempt::VARCHAR]
    UNION ALL SELECT key, 'state_mismatch' FROM stored_records
    WHERE readable AND (content ->> '$.state') <> path_state
      AND NOT (path_state = 'SUCCESS' AND (content ->> '$.state') LIKE 'FAILURE%')
    UNION ALL SELECT key, 'leftover' FROM stored_records AS record
    WHERE in_place AND path_state NOT IN ('SUCCESS', 'AWAITING') AND EXISTS (
        FROM stored_records AS success
        WHERE success.in_place AND success.path_state = 'SUCCESS' AND success.granule_id = record.granule_id
          AND success.source_granule_id = record.source_granule_id AND success.last_modified > record.last_modified)
)
SELECT key, finding, last_modified FROM findings JOIN ledger_objects USING (key)
