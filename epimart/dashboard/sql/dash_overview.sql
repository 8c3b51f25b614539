-- uses: fact_rows
SELECT *, 100 * jumlah_sembuh / jumlah_kasus AS recovery_rate,
    100 * jumlah_meninggal / jumlah_kasus AS mortality_rate
FROM (
    SELECT ifnull(tahun::TEXT, 'ALL') AS periode, count(DISTINCT kode_kabupaten_kota) AS regions,
        sum(COLUMNS('^jumlah_'))::BIGINT
    FROM fact_rows
    GROUP BY ROLLUP (tahun)
    HAVING count(*) > 0
)
