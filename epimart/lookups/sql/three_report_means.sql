-- uses: yearly_case_totals
SELECT *,
    avg(total_kasus) OVER (PARTITION BY kode_kabupaten_kota ORDER BY tahun ROWS 2 PRECEDING) AS mean_kasus
FROM yearly_case_totals
