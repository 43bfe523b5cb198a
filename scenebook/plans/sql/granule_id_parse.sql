WITH ids AS (
    SELECT DISTINCT granule_id, string_split(granule_id, '.') AS fields,
           try_strptime(fields[4], '%Y%jT%H%M%S') AS begins
    FROM ledger_puts
    WHERE granule_id IS NOT NULL
), parsed AS (
    SELECT granule_id, fields[1] AS product, fields[2] AS platform, fields[3] AS tile,
           begins AT TIME ZONE 'UTC' AS begin_datetime, fields[4] AS stamp,
           fields[5] || '.' || fields[6] AS version, granule_id AS formatted
    FROM ids
    WHERE len(fields) = 6 AND strftime(begins, '%Y%jT%H%M%S') = fields[4] AND year(begins) > 0
)
SELECT granule_id, formatted IS NOT NULL AS valid, product, platform, tile, begin_datetime, stamp, version, formatted
FROM ids LEFT JOIN parsed USING (granule_id)
