-- uses: granule_status
WITH levels AS (
    SELECT 'day' AS level, platform, acquisition_date AS period, granule_id, status FROM granule_status
    UNION ALL
    SELECT 'month', platform, date_trunc('month', acquisition_date)::DATE, granule_id, status FROM granule_status
    UNION ALL
    SELECT 'platform', platform, NULL, granule_id, status FROM granule_status
    UNION ALL
    SELECT 'all', NULL, NULL, granule_id, status FROM granule_status
)
SELECT level, platform, period, count(*) AS pairs, count(DISTINCT granule_id) AS granules,
       count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status LIKE 'FAILURE%') AS failed,
       count(*) FILTER (status = 'AWAITING') AS awaiting, count(*) FILTER (status = 'SUBMITTED') AS submitted,
       succeeded / pairs AS success_share
FROM levels
GROUP BY level, platform, period
