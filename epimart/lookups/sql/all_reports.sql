-- The rows of the nine raw tables in one shape.
SELECT table_name, id, kode_kabupaten_kota, tahun, kategori, jumlah::BIGINT AS jumlah
FROM (
    SELECT 'raw_cases' AS table_name, jenis_kelamin AS kategori, jumlah_kasus AS jumlah,
        id, kode_kabupaten_kota, tahun
    FROM raw_cases
    UNION ALL
    SELECT 'raw_treated', jenis_kelamin, jumlah_pengobatan, id, kode_kabupaten_kota, tahun
    FROM raw_treated
    UNION ALL
    SELECT 'raw_recovered', jenis_kelamin, jumlah_kesembuhan, id, kode_kabupaten_kota, tahun
    FROM raw_recovered
    UNION ALL
    SELECT 'raw_successes', jenis_kelamin, jumlah_keberhasilan_pengobatan,
        id, kode_kabupaten_kota, tahun
    FROM raw_successes
    UNION ALL
    SELECT 'raw_suspects', NULL, jumlah_terduga, id, kode_kabupaten_kota, tahun FROM raw_suspects
    UNION ALL
    SELECT 'raw_deaths', NULL, jumlah_kematian, id, kode_kabupaten_kota, tahun FROM raw_deaths
    UNION ALL
    SELECT 'raw_children', NULL, jumlah_anak, id, kode_kabupaten_kota, tahun FROM raw_children
    UNION ALL
    SELECT 'raw_case_totals', NULL, jumlah_kasus, id, kode_kabupaten_kota, tahun
    FROM raw_case_totals
    UNION ALL
    SELECT 'raw_diseases', jenis_penyakit, jumlah_kasus, id, kode_kabupaten_kota, tahun
    FROM raw_diseases
)
