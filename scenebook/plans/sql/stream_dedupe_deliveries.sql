SELECT DISTINCT event_id, event_time, detail.jobId AS job_id, detail.status FROM job_events
