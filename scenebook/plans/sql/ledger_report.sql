-- uses: fresh_listing, inventory_fields
SELECT outcome, platform, acquisition_date, count(*) AS objects, count(DISTINCT granule_id) AS granules,
       max(attempt) AS max_attempt, max(last_modified_date) AS last_modified_date
FROM inventory_fields
GROUP BY ALL
