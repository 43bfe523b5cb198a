-- uses: aux_days, granule_status
WITH missing AS (
    SELECT day::DATE AS day, row_number() OVER (ORDER BY day)::INT AS place
    FROM generate_series(DATE '2021-01-01', DATE '2025-03-31', INTERVAL 1 DAY) AS period(day)
    WHERE day::DATE NOT IN (SELECT acquisition_date FROM aux_days)
), gaps AS (
    SELECT min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS days FROM missing GROUP BY day - place
)
SELECT gap_start, gap_end, days, count(granule_id) AS waiting_pairs, count(DISTINCT tile) AS waiting_tiles
FROM gaps LEFT JOIN (FROM granule_status WHERE status = 'AWAITING') ON acquisition_date BETWEEN gap_start AND gap_end
GROUP BY ALL
