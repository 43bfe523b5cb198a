WITH versions AS (
    SELECT bucket, key, version_id, max(last_modified_date) AS modified_at,
           bool_or(is_latest IS NOT FALSE) AS is_current, bool_and(is_delete_marker IS TRUE) AS is_marker
    FROM ledger_inventory
    WHERE dt = (SELECT max(dt) FROM ledger_inventory)
    GROUP BY ALL
), replaced AS (
    SELECT *, (SELECT min(s.modified_at) FROM versions s
               WHERE s.bucket = v.bucket AND s.key = v.key AND NOT v.is_current
                 AND (s.modified_at > v.modified_at OR (s.modified_at = v.modified_at AND s.is_current))) AS replaced_at
    FROM versions v
), judged AS (
    SELECT *, (replaced_at < TIMESTAMPTZ '2025-01-30 13:00:00+00') IS TRUE AS expires FROM replaced
)
SELECT * EXCLUDE (expires),
       CASE WHEN expires THEN 'expire'
            WHEN is_current AND is_marker AND count(*) FILTER (NOT expires) OVER (PARTITION BY bucket, key) = 1
                THEN 'drop_marker'
            ELSE 'keep' END AS action
FROM judged
