SELECT dt, count(*) AS listed, count(*) FILTER (is_latest AND NOT is_delete_marker) AS live,
       count(*) FILTER (is_delete_marker) AS delete_markers, count(DISTINCT key) AS distinct_keys,
       max(last_modified_date) AS last_modified_date
FROM ledger_inventory
WHERE dt IN (
    SELECT strftime(hour, '%Y-%m-%d-%H-%M')
    FROM generate_series(TIMESTAMP '2025-01-18 01:00:00', TIMESTAMP '2025-02-01 01:00:00',
                         INTERVAL 1 HOUR) AS period(hour))
GROUP BY dt
