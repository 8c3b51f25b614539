-- uses: mart_region
SELECT m.kode_kabupaten_kota, m.tahun, m.total_kasus, earlier.total_kasus AS previous_kasus,
    m.total_kasus - previous_kasus AS case_change, 100 * case_change / previous_kasus AS growth_rate
FROM mart_region AS m
LEFT JOIN mart_region AS earlier
    ON earlier.kode_kabupaten_kota = m.kode_kabupaten_kota AND earlier.tahun = m.tahun - 1
