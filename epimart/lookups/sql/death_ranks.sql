-- uses: yearly_figures
SELECT kode_kabupaten_kota, tahun, deaths,
    rank() OVER (PARTITION BY tahun ORDER BY deaths DESC)::INT AS rank_by_deaths
FROM yearly_figures
WHERE deaths > 0
