-- uses: reported_listing, inventory_fields
WITH stages AS (
    SELECT dt, ['after', 'before'][row_number() OVER (ORDER BY dt DESC)] AS stage FROM ledger_inventory GROUP BY dt
)
SELECT stage, outcome, platform, dt, count(*) AS objects, count(DISTINCT granule_id) AS granules,
       max(last_modified_date) AS last_modified_date
FROM inventory_fields JOIN stages USING (dt)
WHERE stage IS NOT NULL
GROUP BY ALL
