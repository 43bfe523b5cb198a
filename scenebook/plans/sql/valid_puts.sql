-- uses: scenes
-- `turn` is the put's place in the order in which puts take effect.
SELECT *, row_number() OVER (ORDER BY put_at, put_id) AS turn, state LIKE 'FAILURE%' AS is_failure,
       state NOT IN ('AWAITING', 'SUBMITTED') AS is_outcome
FROM ledger_puts JOIN scenes USING (granule_id)
WHERE source_granule_id IS NOT NULL AND attempt >= 0
  AND state IN ('SUCCESS', 'FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE', 'AWAITING', 'SUBMITTED')
