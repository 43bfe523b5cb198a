-- provides: listing
SELECT '2025-02-01-01-00' AS dt, key, true AS is_latest, false AS is_delete_marker, last_modified AS last_modified_date
FROM ledger_objects
WHERE starts_with(key, 'logs/')
