-- uses: countable_reports, region_members
SELECT kode_kabupaten_kota, tahun, unnest(['LAKI-LAKI', 'PEREMPUAN']) AS jenis_kelamin,
    'ANAK' AS kategori_usia, jumlah AS jumlah_kasus, 0::BIGINT AS jumlah_terduga,
    0::BIGINT AS jumlah_diobati, 0::BIGINT AS jumlah_sembuh,
    0::BIGINT AS jumlah_berhasil_diobati, 0::BIGINT AS jumlah_meninggal
FROM countable_reports
SEMI JOIN region_members USING (kode_kabupaten_kota)
WHERE table_name = 'raw_children' AND tahun IN (SELECT tahun FROM raw_cases)
