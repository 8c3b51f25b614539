-- uses: all_reports
SELECT table_name, kode_kabupaten_kota, tahun, kategori AS jenis_kelamin, id, jumlah,
    count(*) OVER same_key - 1 AS superseded_rows
FROM all_reports
WHERE kode_kabupaten_kota IS NOT NULL AND tahun IS NOT NULL AND (
    table_name IN ('raw_suspects', 'raw_deaths', 'raw_children')
    OR table_name IN ('raw_treated', 'raw_recovered', 'raw_successes') AND kategori IS NOT NULL
)
WINDOW same_key AS (PARTITION BY table_name, kode_kabupaten_kota, tahun, kategori)
QUALIFY row_number() OVER (same_key ORDER BY id DESC NULLS LAST, jumlah DESC NULLS LAST) = 1
