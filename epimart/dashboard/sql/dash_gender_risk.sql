-- uses: fact_adult
SELECT jenis_kelamin, sum(jumlah_kasus)::BIGINT AS total_kasus,
    100 * total_kasus / sum(total_kasus) OVER () AS case_share,
    100 * sum(jumlah_sembuh) / total_kasus AS recovery_rate,
    100 * sum(jumlah_berhasil_diobati) / nullif(sum(jumlah_diobati), 0) AS success_rate
FROM fact_adult
GROUP BY jenis_kelamin
