-- uses: fact_rows, countable_reports
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY kode_kabupaten_kota, tahun, kategori_usia) AS sharing
    FROM (SELECT DISTINCT kode_kabupaten_kota, tahun, jenis_kelamin, kategori_usia FROM fact_rows)
), totals AS (
    SELECT table_name, kode_kabupaten_kota, tahun, kategori, sum(jumlah) AS total
    FROM countable_reports
    GROUP BY ALL
), parts AS (
    SELECT cells.*, table_name,
        CASE WHEN kategori IS NOT NULL OR sharing = 1 THEN total
            WHEN jenis_kelamin = 'PEREMPUAN' THEN total // 2
            ELSE total - total // 2 END::BIGINT AS part
    FROM cells JOIN totals USING (kode_kabupaten_kota, tahun)
    WHERE if(kategori_usia = 'ANAK', table_name = 'raw_children',
        kategori = jenis_kelamin OR table_name IN ('raw_suspects', 'raw_deaths'))
)
SELECT kode_kabupaten_kota, tahun, jenis_kelamin, kategori_usia,
    max(if(table_name IN ('raw_cases', 'raw_children'), part, 0)) AS jumlah_kasus,
    max(if(table_name = 'raw_suspects', part, 0)) AS jumlah_terduga,
    max(if(table_name = 'raw_treated', part, 0)) AS jumlah_diobati,
    max(if(table_name = 'raw_recovered', part, 0)) AS jumlah_sembuh,
    max(if(table_name = 'raw_successes', part, 0)) AS jumlah_berhasil_diobati,
    max(if(table_name = 'raw_deaths', part, 0)) AS jumlah_meninggal
FROM parts
GROUP BY ALL
