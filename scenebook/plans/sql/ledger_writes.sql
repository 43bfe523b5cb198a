-- Every write that replaying `entries` makes, with the turns at which it is made, cleaned and overwritten.
WITH fates AS (
    SELECT *, CASE WHEN state = 'AWAITING'
                       THEN min(turn) FILTER (cleans AND state = 'SUBMITTED') OVER later
                   WHEN state = 'SUBMITTED'
                       THEN min(turn) FILTER (cleans AND state NOT IN ('AWAITING', 'SUBMITTED')) OVER later
                   WHEN state LIKE 'FAILURE%'
                       THEN min(turn) FILTER (cleans AND state = 'SUCCESS') OVER later END AS cleaned_in
    FROM entries
    WINDOW later AS (PARTITION BY granule_id, source_granule_id ORDER BY turn
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), writes AS (
    SELECT *, state AS path_state, turn AS written_in FROM fates
    UNION ALL
    SELECT * REPLACE (NULL AS cleaned_in), 'SUCCESS', cleaned_in
    FROM fates
    WHERE state LIKE 'FAILURE%' AND cleaned_in IS NOT NULL
    QUALIFY turn = max(turn) OVER (PARTITION BY fates.cleaned_in, state, attempt)
)
SELECT *, lag(turn) OVER slot AS overwrites, lead(written_in) OVER slot AS overwritten_in,
       least(cleaned_in, overwritten_in) AS ended_in
FROM writes
WINDOW slot AS (
    PARTITION BY granule_id, source_granule_id, path_state, attempt
    ORDER BY written_in, list_position(['SUCCESS', 'FAILURE_NONRETRYABLE', 'FAILURE_RETRYABLE'], state)
)
