-- uses: old_entries, ledger_writes
WITH held AS (SELECT turn, written_in FROM ledger_writes WHERE ended_in IS NULL)
SELECT put_id, put_at, granule_id, source_granule_id, attempt, state, job_info,
       CASE WHEN turn NOT IN (SELECT turn FROM entries) THEN 'recent'
            WHEN turn IN (SELECT turn FROM held) THEN 'content'
            WHEN turn IN (SELECT written_in FROM held) THEN 'mover' END AS kept_as
FROM valid_puts
WHERE kept_as IS NOT NULL
