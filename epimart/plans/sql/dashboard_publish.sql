-- Reports outside the selection lose their counts, which keeps them out of the fact but not of the dimensions.
WITH chosen AS (
    SELECT kode_kabupaten_kota, unnest(range(2019, 2025))::INT AS tahun, true AS is_chosen
    FROM ${region_members}
    WHERE kode_provinsi IN ('01', '07')
), chosen_cases AS (
    SELECT * REPLACE (if(is_chosen, jumlah_kasus, NULL) AS jumlah_kasus)
    FROM raw_cases LEFT JOIN chosen USING (kode_kabupaten_kota, tahun)
), chosen_children AS (
    FROM raw_children SEMI JOIN chosen USING (kode_kabupaten_kota, tahun)
)
SELECT 'ALL' AS edition, * FROM ${dashboard_controls}
UNION ALL
SELECT 'SELECTED', *
FROM (WITH raw_cases AS (FROM chosen_cases), raw_children AS (FROM chosen_children) FROM ${dashboard_controls})
