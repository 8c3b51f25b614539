-- uses: monthly_estimates
SELECT m.kode_kabupaten_kota, m.tahun, m.bulan, m.cases AS total_kasus, m.recovered AS total_sembuh,
    (20000 * (m.cases - a.cases) + sign(m.cases - a.cases) * a.cases) // (2 * a.cases) * 0.01
        AS mom_growth_rate,
    (20000 * (m.cases - b.cases) + sign(m.cases - b.cases) * b.cases) // (2 * b.cases) * 0.01
        AS yoy_growth_rate
FROM monthly_estimates AS m
LEFT JOIN monthly_estimates AS a
    ON a.kode_kabupaten_kota = m.kode_kabupaten_kota AND a.month_number = m.month_number - 1
LEFT JOIN monthly_estimates AS b
    ON b.kode_kabupaten_kota = m.kode_kabupaten_kota AND b.month_number = m.month_number - 12
