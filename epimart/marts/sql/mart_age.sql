-- uses: fact_rows
SELECT row_number() OVER (ORDER BY tahun, kategori_usia) AS age_id, kategori_usia, tahun,
    cases::BIGINT AS total_kasus,
    ((20000 * cases + of_year) // (2 * of_year))::BIGINT * 0.01 AS persentase_kasus
FROM (
    SELECT kategori_usia, tahun, sum(jumlah_kasus) AS cases,
        sum(cases) OVER (PARTITION BY tahun) AS of_year
    FROM fact_rows
    GROUP BY kategori_usia, tahun
)
