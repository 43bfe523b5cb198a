-- uses: valid_puts
WITH outcomes AS (
    SELECT *, count(*) FILTER (state = 'SUCCESS')
              OVER (PARTITION BY granule_id, source_granule_id ORDER BY turn DESC) AS streak
    FROM valid_puts
    WHERE is_outcome
)
SELECT arg_min(put_id, turn) AS first_put_id, granule_id, source_granule_id,
       count(DISTINCT attempt) FILTER (is_failure) AS attempts, count(*) FILTER (is_failure) AS failures,
       count(*) FILTER (state = 'FAILURE_RETRYABLE') AS retryable, min(put_at) AS started_at,
       max(put_at) FILTER (is_failure) AS last_failed_at, max(put_at) FILTER (state = 'SUCCESS') AS ended_at
FROM outcomes
GROUP BY granule_id, source_granule_id, streak
HAVING attempts >= 3
