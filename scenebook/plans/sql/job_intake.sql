-- uses: landed_granules, aux_days, free_slots
WITH arrivals AS (
    SELECT *, (acquired_at AT TIME ZONE 'UTC')::DATE IN (SELECT acquisition_date FROM aux_days) AS ready
    FROM landed_granules
    QUALIFY row_number() OVER (
        PARTITION BY message_id, source_granule_id ORDER BY received_at, receipt_id, record_pos
    ) = 1
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY ready ORDER BY received_at, receipt_id, record_pos)
              <= (SELECT slots FROM free_slots) AS has_slot
    FROM arrivals
)
SELECT message_id, source_granule_id, granule_id, received_at,
       CASE WHEN NOT ready THEN 'AWAITING' WHEN has_slot THEN 'SUBMITTED' ELSE 'DEFERRED' END AS decision,
       CASE WHEN ready AND has_slot THEN replace(granule_id, '.', '-') || '_0' END AS job_name
FROM queued
