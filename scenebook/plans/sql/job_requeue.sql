-- uses: resubmissions
SELECT * EXCLUDE (queue, sent_at) FROM resubmissions WHERE queue = 'retry'
