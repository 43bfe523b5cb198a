-- uses: job_runs
WITH jobs AS (
    SELECT created_at, stopped_at FROM job_runs WHERE created_at < stopped_at
), hours AS (
    SELECT hour AT TIME ZONE 'UTC' AS hour_start, (hour + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS hour_end
    FROM range(TIMESTAMP '2025-03-14', TIMESTAMP '2025-04-01', INTERVAL 1 HOUR) AS period(hour)
), loads AS (
    SELECT moment, (SELECT count(*) FROM jobs WHERE created_at <= moment AND moment < stopped_at) AS active
    FROM (SELECT hour_start AS moment FROM hours UNION SELECT created_at FROM jobs)
)
SELECT hour_start,
       (SELECT count(*) FROM jobs WHERE created_at >= hour_start AND created_at < hour_end) AS created,
       (SELECT count(*) FROM jobs WHERE stopped_at >= hour_start AND stopped_at < hour_end) AS stopped,
       (SELECT count(*) FROM jobs WHERE created_at < hour_start AND stopped_at >= hour_start) AS carried_in,
       (SELECT max(active) FROM loads WHERE moment >= hour_start AND moment < hour_end) AS peak_active
FROM hours
