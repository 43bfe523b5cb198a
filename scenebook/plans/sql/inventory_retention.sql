SELECT dt, dt < '2025-01-18-01-00' AS expired, count(*) AS rows_before,
       count(*) FILTER (dt >= '2025-01-18-01-00') AS rows_after
FROM ledger_inventory
GROUP BY dt
