-- uses: fact_rows, release_rows, dim_region_insert_new
SELECT *, false AS appended FROM fact_rows
UNION ALL
SELECT *, true
FROM release_rows ANTI JOIN fact_rows USING (kode_kabupaten_kota, tahun, jenis_kelamin, kategori_usia)
WHERE kode_kabupaten_kota IN (SELECT kode_kabupaten_kota FROM dim_region_insert_new)
