-- uses: valid_puts
WITH results AS (
    SELECT granule_id, source_granule_id, platform, attempt, arg_max(state, turn) AS result
    FROM valid_puts
    WHERE is_outcome
    GROUP BY ALL
)
SELECT this.platform, this.attempt, coalesce(previous.result, 'NONE') AS previous_result, count(*) AS pairs,
       count(*) FILTER (this.result = 'SUCCESS') AS succeeded, succeeded / pairs AS success_share
FROM results AS this LEFT JOIN results AS previous
    ON previous.granule_id = this.granule_id AND previous.source_granule_id = this.source_granule_id
   AND previous.attempt = this.attempt - 1
GROUP BY this.platform, this.attempt, previous_result
