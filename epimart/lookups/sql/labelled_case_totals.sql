-- uses: yearly_case_totals, region_members, time_members
SELECT nama_provinsi, kode_kabupaten_kota, nama_kabupaten_kota, tahun, semester, total_kasus
FROM yearly_case_totals
JOIN region_members USING (kode_kabupaten_kota)
JOIN time_members USING (tahun)
