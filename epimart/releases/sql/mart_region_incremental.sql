-- uses: cases_upsert
-- The regional mart built afresh from the merged cases. The rows without a count add no cases, but
-- keep every name and year known, as the stored dimensions do.
WITH revised AS (
    SELECT * EXCLUDE (origin) FROM cases_upsert
    UNION ALL
    SELECT * REPLACE (NULL AS jumlah_kasus) FROM (FROM raw_cases UNION ALL FROM raw_cases_next)
)
SELECT afresh.* EXCLUDE (nama_kabupaten_kota), earlier.total_kasus AS previous_kasus
FROM (WITH raw_cases AS (FROM revised) FROM ${mart_region}) AS afresh
LEFT JOIN ${mart_region} AS earlier USING (kode_kabupaten_kota, tahun)
