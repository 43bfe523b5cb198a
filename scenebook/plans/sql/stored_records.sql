-- uses: ledger_path_parse
SELECT *, TRY_CAST(body AS JSON) AS content,
       (json_type(content, '$.granule_id') = 'VARCHAR' AND json_type(content, '$.source_granule_id') = 'VARCHAR'
        AND json_type(content, '$.attempt') IN ('BIGINT', 'UBIGINT')
        AND (content ->> '$.state') IN ('SUCCESS', 'FAILURE_RETRYABLE', 'FAILURE_NONRETRYABLE', 'AWAITING', 'SUBMITTED')
       ) IS TRUE AS readable
FROM ledger_path_parse JOIN ledger_objects USING (key)
WHERE verdict = 'record'
