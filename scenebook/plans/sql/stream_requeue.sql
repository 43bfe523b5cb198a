-- uses: job_requeue
FROM job_requeue
