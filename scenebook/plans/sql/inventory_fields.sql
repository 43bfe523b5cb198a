-- The live rows of `listing`, with the fields that their keys hold.
WITH found AS (
    SELECT *, regexp_extract(key, 'acquisition_date=([0-9-]+)', 1) AS written,
           try_strptime(written, '%Y-%m-%d') AS acquired
    FROM listing
    WHERE is_latest AND NOT is_delete_marker
)
SELECT dt,
       nullif(regexp_extract(key, '(?:outcome|state)=(\w+)', 1), '') AS outcome,
       nullif(regexp_extract(key, 'platform=(\w+)', 1), '') AS platform,
       if(strftime(acquired, '%Y-%m-%d') = written AND year(acquired) > 0, acquired AT TIME ZONE 'UTC', NULL)
           AS acquisition_date,
       nullif(regexp_extract(key, 'granule_id=([\w.]+)', 1), '') AS granule_id,
       nullif(regexp_extract(key, 'source_granule_id=([\w.]+)', 1), '') AS source_granule_id,
       TRY_CAST(regexp_extract(key, 'attempt=([0-9]+)', 1) AS INT) AS attempt,
       last_modified_date, key
FROM found
