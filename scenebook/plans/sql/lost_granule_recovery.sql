-- uses: lost_granules, aux_days, free_slots
WITH waiting AS (
    SELECT granule_id, source_granule_id, last_sent_at AS waiting_since,
           strptime(split_part(granule_id, '.', 4), '%Y%jT%H%M%S')::DATE
               IN (SELECT acquisition_date FROM aux_days) AS available
    FROM lost_granules
    WHERE last_sent_at <= TIMESTAMPTZ '2025-03-31 18:00:00+00'
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY available ORDER BY waiting_since, granule_id, source_granule_id)
              <= (SELECT slots FROM free_slots) AS has_slot
    FROM waiting
)
SELECT granule_id, source_granule_id, waiting_since,
       CASE WHEN NOT available THEN 'AWAITING' WHEN has_slot THEN 'SUBMITTED' ELSE 'DEFERRED' END AS decision,
       CASE WHEN available AND has_slot THEN replace(granule_id, '.', '-') || '_0' END AS job_name
FROM queued
