-- uses: yearly_figures
SELECT kode_kabupaten_kota, sum(deaths)::BIGINT AS total_meninggal
FROM yearly_figures
GROUP BY ALL
HAVING sum(deaths) > 500
