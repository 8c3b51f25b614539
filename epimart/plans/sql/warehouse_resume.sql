-- uses: fact_rows
SELECT tahun, kategori_usia, count(*) AS fact_rows, count(DISTINCT kode_kabupaten_kota) AS regions,
    sum(jumlah_kasus)::BIGINT AS total_kasus, sum(jumlah_sembuh)::BIGINT AS total_sembuh,
    sum(jumlah_meninggal)::BIGINT AS total_meninggal
FROM fact_rows
GROUP BY ALL
