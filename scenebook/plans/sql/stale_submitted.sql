-- uses: ledger_current
SELECT granule_id, source_granule_id, attempt, submitted.put_at,
       (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(submitted.put_at)) // 3600000000 AS age_hours,
       arg_min(other.path_state, list_position(
           ['SUCCESS', 'FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE'], other.path_state)) AS outcome_state
FROM ledger_current AS submitted JOIN ledger_current AS other USING (granule_id, source_granule_id, attempt)
WHERE submitted.path_state = 'SUBMITTED' AND submitted.put_at < TIMESTAMPTZ '2025-03-31 00:00:00+00'
GROUP BY ALL
