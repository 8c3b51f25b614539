-- uses: monthly_estimates
SELECT kode_kabupaten_kota, m.nama_kabupaten_kota, m.bulan, m.cases AS kasus_bulanan,
    a.cases AS kasus_bulan_lalu, (20 * (m.cases + a.cases + b.cases) + 3) // 6 * 0.1 AS rata_rata_3_bulan,
    (2000 * (m.cases - a.cases) + sign(m.cases - a.cases) * a.cases) // (2 * a.cases) * 0.1
        AS pertumbuhan_bulanan
FROM monthly_estimates AS m
JOIN monthly_estimates AS a USING (kode_kabupaten_kota, tahun)
JOIN monthly_estimates AS b USING (kode_kabupaten_kota, tahun)
WHERE tahun = 2019 AND m.yearly_cases > 1000 AND a.bulan = m.bulan - 1 AND b.bulan = m.bulan - 2
