-- uses: ledger_record_history
WITH grid AS (
    SELECT day::DATE AS day, (day + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS midnight,
           unnest(['SUCCESS', 'FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE', 'AWAITING', 'SUBMITTED']) AS path_state
    FROM generate_series(DATE '2025-02-01', DATE '2025-03-31', INTERVAL 1 DAY) AS period(day)
)
SELECT day, grid.path_state, count(put_id) AS records,
       count(DISTINCT (granule_id, source_granule_id)) FILTER (put_id IS NOT NULL) AS pairs
FROM grid LEFT JOIN ledger_record_history AS record
    ON record.path_state = grid.path_state AND valid_from < midnight AND coalesce(valid_to, 'infinity') >= midnight
GROUP BY ALL
