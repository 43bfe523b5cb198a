-- uses: granule_status
WITH tile_days AS (
    SELECT platform, tile, acquisition_date AS day, bool_or(status = 'SUCCESS') AS done FROM granule_status GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY platform, tile ORDER BY day)
              - row_number() OVER (PARTITION BY platform, tile, done ORDER BY day) AS island
    FROM tile_days
), worst AS (
    SELECT platform, tile, count(*) AS hole, min(day) AS hole_start
    FROM islands
    WHERE NOT done
    GROUP BY platform, tile, island
    QUALIFY row_number() OVER (PARTITION BY platform, tile ORDER BY hole DESC, hole_start) = 1
)
SELECT platform, tile, count(*) AS days, count(*) FILTER (done) AS days_done,
       min(day) AS first_day, max(day) AS last_day,
       coalesce(hole, 0) AS longest_hole, hole_start
FROM tile_days LEFT JOIN worst USING (platform, tile)
GROUP BY ALL
