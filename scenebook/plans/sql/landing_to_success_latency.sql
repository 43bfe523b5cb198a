-- uses: landed_granules, valid_puts
WITH landings AS (
    SELECT granule_id, source_granule_id, min(sent_at) AS landed_at FROM landed_granules GROUP BY ALL
), latencies AS (
    SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS day,
           (epoch_us(min(put_at) FILTER (state = 'SUCCESS' AND put_at >= landed_at)) - epoch_us(landed_at))
               // 1000000 AS seconds
    FROM landings LEFT JOIN valid_puts USING (granule_id, source_granule_id)
    GROUP BY granule_id, source_granule_id, landed_at
)
SELECT day, count(*) AS landed, count(seconds) AS succeeded,
       list(seconds ORDER BY seconds NULLS LAST)[(50 * succeeded + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[(95 * succeeded + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds
FROM latencies
GROUP BY day
