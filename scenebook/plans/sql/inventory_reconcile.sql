-- uses: granule_processing_events
SELECT key,
       CASE WHEN listed.key IS NULL THEN 'not_listed' WHEN stored.key IS NULL THEN 'not_stored'
            WHEN listed_modified IS DISTINCT FROM last_modified THEN 'time_differs' END AS difference,
       listed_modified, last_modified AS stored_modified
FROM (SELECT key, max(last_modified_date) AS listed_modified FROM granule_processing_events GROUP BY key) AS listed
FULL JOIN ledger_objects AS stored USING (key)
WHERE difference IS NOT NULL
