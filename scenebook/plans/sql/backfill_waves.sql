-- uses: ledger_current, aux_available, scenes
SELECT granule_id, source_granule_id,
       row_number() OVER (ORDER BY begin_datetime, granule_id, source_granule_id) AS plan_pos,
       (plan_pos + 9999) // 10000 AS wave,
       if(bool_and(path_state = 'AWAITING'), 0, max(attempt)::BIGINT + 1) AS attempt
FROM ledger_current JOIN aux_available USING (granule_id) JOIN scenes USING (granule_id)
WHERE available
GROUP BY granule_id, source_granule_id, begin_datetime
HAVING NOT bool_or(path_state = 'SUCCESS')
