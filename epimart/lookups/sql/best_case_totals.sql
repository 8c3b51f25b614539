-- uses: yearly_figures
SELECT kode_kabupaten_kota, tahun, if(case_total > 0, case_total, cases) AS total_kasus
FROM yearly_figures
WHERE case_total + cases > 0
