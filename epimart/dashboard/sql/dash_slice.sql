-- uses: fact_rows, region_members
SELECT kode_kabupaten_kota, nama_kabupaten_kota, kode_provinsi,
    sum(jumlah_kasus)::BIGINT AS total_kasus, sum(jumlah_sembuh)::BIGINT AS total_sembuh,
    sum(jumlah_meninggal)::BIGINT AS total_meninggal,
    100 * total_kasus / sum(total_kasus) OVER () AS case_share,
    rank() OVER (ORDER BY total_kasus DESC)::INT AS rank_by_cases
FROM fact_rows JOIN region_members USING (kode_kabupaten_kota)
WHERE tahun IN (2022, 2023, 2024) AND kode_provinsi IN ('01', '07')
GROUP BY kode_kabupaten_kota, nama_kabupaten_kota, kode_provinsi
