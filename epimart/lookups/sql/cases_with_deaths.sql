-- uses: yearly_figures
SELECT kode_kabupaten_kota, tahun, cases AS total_kasus, deaths AS total_meninggal
FROM yearly_figures
WHERE cases > 0
