-- uses: fact_rows, region_members
-- (20000 * part + whole) // (2 * whole) is a percentage in hundredths, rounded half up.
SELECT kode_kabupaten_kota, nama_kabupaten_kota, tahun,
    cases::BIGINT AS total_kasus, recovered::BIGINT AS total_sembuh, died::BIGINT AS total_meninggal,
    ((20000 * recovered + cases) // (2 * cases))::BIGINT * 0.01 AS tingkat_kesembuhan,
    ((20000 * died + cases) // (2 * cases))::BIGINT * 0.01 AS tingkat_kematian,
    rank() OVER (PARTITION BY tahun ORDER BY cases DESC)::INT AS rank_by_cases
FROM (
    SELECT kode_kabupaten_kota, tahun,
        sum(jumlah_kasus) AS cases, sum(jumlah_sembuh) AS recovered, sum(jumlah_meninggal) AS died
    FROM fact_rows
    GROUP BY ALL
) JOIN region_members USING (kode_kabupaten_kota)
WHERE tahun >= 2015 AND cases > 10
