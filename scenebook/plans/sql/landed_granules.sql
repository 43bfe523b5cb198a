-- uses: notifications_flatten
WITH named AS (
    SELECT *, string_split(object_key, '/')[-1] AS name FROM notifications_flatten WHERE bucket IS NOT NULL
), sources AS (
    SELECT *,
           CASE WHEN contains(ltrim(name, '.'), '.') THEN regexp_replace(name, '\.[^.]*$', '') ELSE name END AS source,
           string_split(source, '_') AS fields,
           left(fields[3], 15) AS written,
           try_strptime(written, '%Y%m%dT%H%M%S') AS acquired
    FROM named
)
SELECT receipt_id, record_pos, message_id, sent_at, received_at, size_bytes, source AS source_granule_id,
       'SCN.S30.' || fields[6] || '.' || strftime(acquired, '%Y%jT%H%M%S') || '.v2.0' AS granule_id,
       fields[6] AS tile, acquired AT TIME ZONE 'UTC' AS acquired_at
FROM sources
WHERE NOT contains(fields[6], '.') AND strftime(acquired, '%Y%m%dT%H%M%S') = written AND year(acquired) > 0
