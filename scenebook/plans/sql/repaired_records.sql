-- uses: ledger_repair, ledger_scan
-- The stored records once the repair is carried out. Ids that are too long for a file name are left out.
WITH repaired AS (
    SELECT * EXCLUDE (last_modified) FROM ledger_scan ANTI JOIN ledger_repair USING (key)
    UNION ALL
    SELECT r.key, upper(regexp_extract(r.key, 'state=(\w+)', 1)), granule_id, source_granule_id, attempt, true, readable,
           logged_state, job_id
    FROM ledger_repair r JOIN ledger_scan s ON s.key = r.source_key
)
FROM repaired WHERE NOT regexp_matches(key, '[^/]{256}')
