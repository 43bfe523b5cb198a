-- uses: granule_id_parse
SELECT granule_id, platform, tile, begin_datetime, (begin_datetime AT TIME ZONE 'UTC')::DATE AS acquisition_date
FROM granule_id_parse
WHERE valid
