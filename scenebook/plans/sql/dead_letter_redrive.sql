-- uses: resubmissions
SELECT * EXCLUDE (queue, sent_at)
FROM resubmissions
WHERE queue = 'dead_letter' AND sent_at >= TIMESTAMPTZ '2025-03-18 00:00:00+00'
