-- uses: granule_status, ledger_current, aux_available, free_slots
WITH waiting AS (
    SELECT granule_id, source_granule_id, available, min(put_at) AS waiting_since
    FROM granule_status JOIN ledger_current USING (granule_id, source_granule_id) JOIN aux_available USING (granule_id)
    WHERE status = 'AWAITING' AND path_state = 'AWAITING'
    GROUP BY ALL
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY available ORDER BY waiting_since, granule_id, source_granule_id)
              <= (SELECT slots FROM free_slots) AS has_slot
    FROM waiting
)
SELECT granule_id, source_granule_id, waiting_since,
       CASE WHEN NOT available THEN 'AWAITING' WHEN has_slot THEN 'SUBMITTED' ELSE 'DEFERRED' END AS decision,
       CASE WHEN available AND has_slot THEN replace(granule_id, '.', '-') || '_0' END AS job_name
FROM queued
