-- uses: job_tries
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT job_id, host FROM job_tries WHERE try_state = 'FAILURE_RETRYABLE' AND host IS NOT NULL
), reach AS (
    SELECT job_id, host FROM links
    UNION
    SELECT reach.job_id, onward.host
    FROM reach JOIN links AS sharing USING (host) JOIN links AS onward ON onward.job_id = sharing.job_id
)
SELECT reach.job_id, min(links.job_id) AS incident_id, count(DISTINCT links.job_id) AS incident_jobs,
       count(DISTINCT host) AS incident_hosts
FROM reach JOIN links USING (host)
GROUP BY reach.job_id
