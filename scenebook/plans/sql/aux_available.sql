-- uses: scenes, aux_days
SELECT granule_id, acquisition_date, has_vj104 IS TRUE AS has_vj104, has_vnp04 IS TRUE AS has_vnp04,
       available_since IS NOT NULL AS available, available_since
FROM scenes LEFT JOIN aux_days USING (acquisition_date)
