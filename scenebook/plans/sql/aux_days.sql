-- The ancillary files of each day. A key serves the day whose prefix it starts with.
WITH dated AS (
    SELECT *, try_strptime(substr(key, 31, 7), '%Y%j')::DATE AS acquisition_date,
           starts_with(key, strftime(acquisition_date, 'lasrc_aux/LADS/%Y/VJ104ANC.A%Y%j')) AS is_vj104,
           starts_with(key, strftime(acquisition_date, 'lasrc_aux/LADS/%Y/VNP04ANC.A%Y%j')) AS is_vnp04
    FROM aux_objects
)
SELECT acquisition_date, bool_or(is_vj104) AS has_vj104, bool_or(is_vnp04) AS has_vnp04,
       min(last_modified) AS available_since
FROM dated
WHERE is_vj104 OR is_vnp04
GROUP BY ALL
