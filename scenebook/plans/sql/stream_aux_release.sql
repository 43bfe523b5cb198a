-- uses: landed_granules, aux_days
WITH landings AS (
    SELECT granule_id, source_granule_id, (acquired_at AT TIME ZONE 'UTC')::DATE AS acquisition_date,
           min(received_at) AS landed_at
    FROM landed_granules
    GROUP BY ALL
)
SELECT granule_id, source_granule_id, landed_at, available_since AS aux_at,
       if(aux_at < landed_at, landed_at, aux_at) AS released_at,
       (epoch_us(released_at) - epoch_us(landed_at)) // 1000000 AS wait_seconds
FROM landings LEFT JOIN aux_days USING (acquisition_date)
