-- uses: status_changes
WITH timed AS (
    SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, status, place,
           (epoch_us(lead(event_time) OVER job) - epoch_us(event_time)) // 1000000 AS seconds
    FROM status_changes
    WHERE job_queue = 'scene-main'
    WINDOW job AS (PARTITION BY job_id ORDER BY event_time, tries, place, event_id)
)
SELECT day, status, count(*) AS stays, sum(seconds)::BIGINT AS total_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds, max(seconds) AS max_seconds
FROM timed
WHERE place <= 5 AND seconds IS NOT NULL
GROUP BY day, status
