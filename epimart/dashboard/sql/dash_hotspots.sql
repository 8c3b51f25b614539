-- uses: mart_region, region_members
SELECT kode_kabupaten_kota, kode_provinsi, min(tahun) AS first_year, max(tahun) AS last_year,
    arg_min(total_kasus, tahun) AS first_kasus, arg_max(total_kasus, tahun) AS last_kasus,
    arg_min(place, tahun) AS first_rank, arg_max(place, tahun) AS last_rank,
    last_rank <= 5 AND last_rank < first_rank AS emerging
FROM (
    SELECT *, rank() OVER (PARTITION BY kode_provinsi, tahun ORDER BY total_kasus DESC)::INT AS place
    FROM mart_region JOIN region_members USING (kode_kabupaten_kota)
)
GROUP BY kode_kabupaten_kota, kode_provinsi
