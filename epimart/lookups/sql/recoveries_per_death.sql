-- uses: yearly_figures
SELECT kode_kabupaten_kota, tahun, recovered, deaths,
    if(deaths > 0, recovered / deaths, NULL) AS recoveries_per_death
FROM yearly_figures
WHERE recovered + deaths > 0
