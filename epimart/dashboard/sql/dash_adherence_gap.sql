-- uses: fact_adult
SELECT jenis_kelamin, tahun, sum(jumlah_diobati)::BIGINT AS treated,
    sum(jumlah_berhasil_diobati)::BIGINT AS successes, treated - successes AS gap,
    100 * gap / nullif(treated, 0) AS gap_rate
FROM fact_adult
GROUP BY jenis_kelamin, tahun
