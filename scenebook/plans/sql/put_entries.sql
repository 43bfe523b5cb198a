-- uses: valid_puts
-- provides: entries
SELECT *, true AS cleans FROM valid_puts
