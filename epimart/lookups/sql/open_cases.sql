-- uses: yearly_figures
SELECT kode_kabupaten_kota, tahun, cases, recovered, deaths, cases - recovered - deaths AS open_cases,
    100 * open_cases / cases AS open_share
FROM yearly_figures
WHERE cases > 0
