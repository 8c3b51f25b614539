-- uses: mart_region, allocated_fact_rows
WITH once AS (
    SELECT kode_kabupaten_kota, tahun, sum(jumlah_kasus) AS cases,
        ((20000 * sum(jumlah_sembuh) + cases) // (2 * cases))::BIGINT * 0.01 AS recovery,
        ((20000 * sum(jumlah_meninggal) + cases) // (2 * cases))::BIGINT * 0.01 AS mortality
    FROM allocated_fact_rows
    GROUP BY kode_kabupaten_kota, tahun
)
SELECT kode_kabupaten_kota, nama_kabupaten_kota, tahun,
    tingkat_kesembuhan AS published_recovery, tingkat_kematian AS published_mortality,
    ['WARNING', 'DANGER'][(tingkat_kesembuhan < 50)::INT + (tingkat_kematian > 5)::INT] AS published_alert,
    recovery AS counted_once_recovery, mortality AS counted_once_mortality,
    ['WARNING', 'DANGER'][(recovery < 50)::INT + (mortality > 5)::INT] AS counted_once_alert
FROM mart_region JOIN once USING (kode_kabupaten_kota, tahun)
WHERE published_alert IS DISTINCT FROM counted_once_alert
