-- uses: yearly_case_totals
SELECT t.*, earlier.tahun AS previous_year, earlier.total_kasus AS previous_kasus
FROM yearly_case_totals AS t
ASOF LEFT JOIN yearly_case_totals AS earlier
    ON t.kode_kabupaten_kota = earlier.kode_kabupaten_kota AND t.tahun > earlier.tahun
