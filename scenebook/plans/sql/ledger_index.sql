-- uses: ledger_path_parse
SELECT path_state,
       CASE WHEN path_state = 'SUCCESS'
            THEN date_trunc('quarter', try_strptime(split_part(granule_id, '.', 4), '%Y%jT%H%M%S'))::DATE
       END AS acquired_quarter,
       count(*) AS records, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, max(last_modified) AS last_modified
FROM ledger_path_parse JOIN ledger_objects USING (key)
WHERE in_place
GROUP BY ALL
