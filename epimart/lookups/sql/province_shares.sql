SELECT kode_provinsi, tahun, cases::BIGINT AS total_kasus,
    ((20000 * cases + of_year) // (2 * of_year))::BIGINT * 0.01 AS case_share
FROM (
    SELECT kode_provinsi, tahun, sum(jumlah_kasus) AS cases, sum(cases) OVER (PARTITION BY tahun) AS of_year
    FROM raw_cases
    WHERE kode_kabupaten_kota IS NOT NULL AND jumlah_kasus > 0 AND tahun BETWEEN 2010 AND 2025
    GROUP BY kode_provinsi, tahun
)
