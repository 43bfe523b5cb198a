-- Each receipt with the list of records inside it: empty if absent, null if the body is unreadable.
WITH envelopes AS (
    SELECT *, TRY_CAST(body AS JSON) AS envelope FROM landing_messages
), notices AS (
    SELECT *, CASE WHEN json_type(envelope, '$.Message') = 'VARCHAR'
                   THEN TRY_CAST(envelope ->> '$.Message' AS JSON) END AS notice
    FROM envelopes
)
SELECT * EXCLUDE (envelope, notice),
       CASE WHEN json_type(notice, '$.Records') = 'ARRAY' THEN json_extract(notice, '$.Records[*]')
            WHEN json_type(notice) = 'OBJECT' AND json_type(notice, '$.Records') IS NULL THEN [] END AS records
FROM notices
