-- uses: yearly_case_totals
FROM yearly_case_totals ORDER BY total_kasus DESC, kode_kabupaten_kota, tahun LIMIT 10
