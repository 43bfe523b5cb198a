-- uses: job_monitor
WITH interrupted AS (
    SELECT *, split_part(granule_id, '.', 2) AS platform FROM job_monitor WHERE state = 'FAILURE_RETRYABLE'
), gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY platform ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS opens
    FROM interrupted
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY platform ORDER BY event_time) AS burst FROM gaps
)
SELECT platform, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS events,
       count(DISTINCT granule_id) AS granules, count(*) FILTER (destination = 'retry') AS requeued
FROM numbered
GROUP BY platform, burst
