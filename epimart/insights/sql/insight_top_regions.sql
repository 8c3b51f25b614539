-- uses: mart_region
SELECT kode_kabupaten_kota, nama_kabupaten_kota, total_kasus, tingkat_kesembuhan, rank_by_cases,
    if(tingkat_kesembuhan >= 85, 'Excellent', if(tingkat_kesembuhan >= 70, 'Good', 'Needs Improvement'))
        AS performance_category
FROM mart_region
WHERE tahun = 2019 AND total_kasus > 500
ORDER BY rank_by_cases, kode_kabupaten_kota
LIMIT 10
