-- uses: valid_puts, granule_status
WITH sources AS (
    SELECT granule_id, source_granule_id, min(put_at) AS first_put_at, bool_or(state = 'SUCCESS') AS succeeded
    FROM valid_puts
    GROUP BY ALL
)
SELECT granule_id, count(*) OVER granule AS sources, count(*) FILTER (succeeded) OVER granule AS succeeded_sources,
       source_granule_id AS newest_source, status AS newest_status,
       status <> 'SUCCESS' AND succeeded_sources > 0 AS outdated
FROM sources JOIN granule_status USING (granule_id, source_granule_id)
WINDOW granule AS (PARTITION BY granule_id)
QUALIFY count(*) OVER granule > 1
    AND row_number() OVER (PARTITION BY granule_id ORDER BY first_put_at DESC, source_granule_id DESC) = 1
