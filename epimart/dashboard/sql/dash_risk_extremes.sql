-- uses: mart_region
SELECT tahun, 'LOWEST RECOVERY' AS extreme, kode_kabupaten_kota, nama_kabupaten_kota, total_kasus,
    tingkat_kesembuhan AS rate
FROM mart_region
QUALIFY tingkat_kesembuhan = min(tingkat_kesembuhan) OVER (PARTITION BY tahun)
UNION ALL
SELECT tahun, 'HIGHEST MORTALITY', kode_kabupaten_kota, nama_kabupaten_kota, total_kasus,
    tingkat_kematian
FROM mart_region
QUALIFY tingkat_kematian = max(tingkat_kematian) OVER (PARTITION BY tahun)
