-- The release's countable reports in the shape of fact rows.
SELECT kode_kabupaten_kota, tahun, jenis_kelamin, 'DEWASA' AS kategori_usia,
    n.jumlah_kasus::BIGINT AS jumlah_kasus, 0::BIGINT AS jumlah_terduga, 0::BIGINT AS jumlah_diobati,
    0::BIGINT AS jumlah_sembuh, 0::BIGINT AS jumlah_berhasil_diobati, 0::BIGINT AS jumlah_meninggal
FROM raw_cases_next AS n
WHERE n.jumlah_kasus > 0 AND tahun BETWEEN 2010 AND 2025 AND jenis_kelamin IN ('LAKI-LAKI', 'PEREMPUAN')
