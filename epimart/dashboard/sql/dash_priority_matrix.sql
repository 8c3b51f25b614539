-- uses: fact_rows
SELECT *, median(total_kasus) OVER () AS median_kasus, median(success_rate) OVER () AS median_success,
    if(total_kasus > median_kasus, 1, 3) + if(success_rate < median_success, 0, 1) AS priority
FROM (
    SELECT kode_kabupaten_kota, sum(jumlah_kasus)::BIGINT AS total_kasus,
        100 * sum(jumlah_berhasil_diobati) / sum(jumlah_diobati) AS success_rate
    FROM fact_rows
    GROUP BY ALL
    HAVING sum(jumlah_diobati) > 0
)
