-- uses: job_runs
WITH failed AS (
    SELECT *, [if(regexp_matches(word, '[0-9]'), '#', word)
               FOR word IN regexp_extract_all(split_part(status_reason, chr(10), 1), '[^ \t\r]+')] AS words
    FROM job_runs
    WHERE state <> 'SUCCESS'
)
SELECT state, exit_code,
       translate(coalesce(array_to_string(words, ' '), ''),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS pattern,
       count(*) AS jobs, count(DISTINCT granule_id) AS granules, min(event_time) AS first_seen,
       max(event_time) AS last_seen, last(job_id ORDER BY event_time, job_id) AS example_job_id
FROM failed
GROUP BY ALL
