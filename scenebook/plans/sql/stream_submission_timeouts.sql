-- uses: valid_puts
WITH answered AS (
    SELECT *, put_at + INTERVAL 3 HOUR AS deadline,
           min(put_at) FILTER (is_outcome)
               OVER (PARTITION BY granule_id, source_granule_id ORDER BY turn DESC) AS answered_at
    FROM valid_puts
)
SELECT put_id, granule_id, source_granule_id, attempt, deadline, answered_at
FROM answered
WHERE state = 'SUBMITTED' AND deadline < (SELECT max(put_at) FROM valid_puts)
  AND (answered_at IS NULL OR answered_at > deadline)
