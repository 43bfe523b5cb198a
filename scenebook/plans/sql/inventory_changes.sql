WITH reports AS (
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt
    FROM (SELECT DISTINCT dt FROM ledger_inventory)
    QUALIFY previous_dt IS NOT NULL
), live AS (
    SELECT dt AS listed_in, key, max(last_modified_date) AS modified
    FROM ledger_inventory
    WHERE is_latest AND NOT is_delete_marker
    GROUP BY ALL
)
SELECT dt, key, previous_dt,
       CASE WHEN earlier.listed_in IS NULL THEN 'added' WHEN later.listed_in IS NULL THEN 'removed'
            WHEN earlier.modified <> later.modified THEN 'rewritten' END AS change,
       earlier.modified AS old_modified, later.modified AS new_modified
FROM (FROM reports JOIN live ON listed_in = previous_dt) AS earlier
FULL JOIN (FROM reports JOIN live ON listed_in = dt) AS later USING (dt, previous_dt, key)
WHERE change IS NOT NULL
