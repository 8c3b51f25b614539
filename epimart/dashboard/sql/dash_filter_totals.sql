-- uses: fact_rows, region_members
SELECT grouping(kode_provinsi) = 1 AS all_provinces, kode_provinsi, tahun, jenis_kelamin, kategori_usia,
    count(DISTINCT kode_kabupaten_kota) AS regions, sum(COLUMNS('^jumlah_'))::BIGINT
FROM fact_rows JOIN region_members USING (kode_kabupaten_kota)
GROUP BY CUBE (kode_provinsi, tahun, jenis_kelamin, kategori_usia)
HAVING count(*) > 0
