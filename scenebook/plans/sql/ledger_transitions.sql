-- uses: valid_puts
WITH steps AS (
    SELECT granule_id, source_granule_id, lag(state, 1, 'START') OVER pair AS from_state, state AS to_state,
           (epoch_us(put_at) - epoch_us(lag(put_at) OVER pair)) / 1e6 AS seconds
    FROM valid_puts
    WINDOW pair AS (PARTITION BY granule_id, source_granule_id ORDER BY turn)
)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT (granule_id, source_granule_id)) AS pairs,
       avg(seconds) AS mean_seconds,
       from_state || '>' || to_state IN (
           'START>AWAITING', 'START>SUBMITTED', 'AWAITING>SUBMITTED', 'SUBMITTED>SUCCESS',
           'SUBMITTED>FAILURE_RETRYABLE', 'SUBMITTED>FAILURE_NONRETRYABLE',
           'FAILURE_RETRYABLE>SUCCESS', 'FAILURE_NONRETRYABLE>SUCCESS') AS foreseen
FROM steps
GROUP BY from_state, to_state
