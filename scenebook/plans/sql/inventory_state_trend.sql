-- uses: reported_listing, inventory_fields
WITH grid AS (
    SELECT dt, unnest((SELECT list(DISTINCT outcome) FROM inventory_fields WHERE outcome IS NOT NULL)) AS outcome
    FROM (SELECT DISTINCT dt FROM ledger_inventory)
)
SELECT dt, outcome, count(DISTINCT key) AS objects, count(DISTINCT granule_id) AS granules,
       objects - lag(objects) OVER (PARTITION BY outcome ORDER BY dt) AS objects_change
FROM grid LEFT JOIN inventory_fields USING (dt, outcome)
GROUP BY dt, outcome
