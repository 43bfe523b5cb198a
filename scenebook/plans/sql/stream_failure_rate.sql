-- uses: job_monitor
WITH windowed AS (
    SELECT state, split_part(granule_id, '.', 2) AS platform,
           to_timestamp(floor(epoch(event_time) / 900) * 900 - unnest([0, 900, 1800, 2700])) AS window_start
    FROM job_monitor
)
SELECT window_start, platform, count(*) AS outcomes, count(*) FILTER (state = 'FAILURE_RETRYABLE') AS retryable,
       count(*) FILTER (state = 'FAILURE_NONRETRYABLE') AS nonretryable,
       (retryable + nonretryable) / outcomes AS failure_rate
FROM windowed
GROUP BY window_start, platform
