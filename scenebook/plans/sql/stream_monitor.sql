-- uses: job_monitor
SELECT event_id, event_time, granule_id, source_granule_id, attempt, state, destination FROM job_monitor
