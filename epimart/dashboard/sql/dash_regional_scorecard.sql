-- uses: fact_adult, region_members
SELECT kode_kabupaten_kota, nama_kabupaten_kota, sum(jumlah_kasus)::BIGINT AS total_kasus,
    100 * total_kasus / sum(total_kasus) OVER () AS case_share,
    100 * total_kasus / nullif(sum(jumlah_terduga), 0) AS detection_rate,
    100 * sum(jumlah_diobati) / total_kasus AS treatment_rate,
    100 * sum(jumlah_berhasil_diobati) / nullif(sum(jumlah_diobati), 0) AS success_rate,
    100 * sum(jumlah_meninggal) / total_kasus AS mortality_rate
FROM fact_adult JOIN region_members USING (kode_kabupaten_kota)
GROUP BY kode_kabupaten_kota, nama_kabupaten_kota
