-- The distinct messages of both queues, with the event in the body or the reason why there is none.
WITH messages AS (
    SELECT *, TRY_CAST(body AS JSON) AS event
    FROM (SELECT 'retry' AS queue, * FROM retry_messages UNION SELECT 'dead_letter', * FROM dead_letters)
)
SELECT * EXCLUDE (event),
       event ->> '$.granule_id' AS granule_id,
       event ->> '$.source_granule_id' AS source_granule_id,
       coalesce(TRY_CAST(event ->> '$.attempt' AS INT), 0) AS attempt,
       event ->> '$.debug_bucket' AS debug_bucket,
       CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN NOT list_has_all(['granule_id', 'source_granule_id', 'attempt', 'debug_bucket'], json_keys(event))
                THEN 'unknown_name'
            WHEN NOT list_has_all(json_keys(event), ['granule_id', 'source_granule_id']) THEN 'missing_name'
            WHEN json_type(event, '$.granule_id') <> 'VARCHAR'
                OR json_type(event, '$.source_granule_id') NOT IN ('VARCHAR', 'NULL')
                OR json_type(event, '$.debug_bucket') NOT IN ('VARCHAR', 'NULL')
                OR json_type(event, '$.attempt') NOT IN ('BIGINT', 'UBIGINT')
                OR len(ltrim(event ->> '$.attempt', '-')) > 9 THEN 'bad_value' END AS reason
FROM messages
