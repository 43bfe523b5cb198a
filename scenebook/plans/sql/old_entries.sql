-- uses: valid_puts
-- provides: entries
SELECT *, true AS cleans FROM valid_puts WHERE put_at < TIMESTAMPTZ '2025-03-18 00:00:00+00'
