-- uses: watched_events
SELECT event_id, event_time, job_id, detail.jobName AS job_name, reason FROM watched_events WHERE reason IS NOT NULL
