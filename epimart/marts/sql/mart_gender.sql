-- uses: fact_adult
SELECT row_number() OVER (ORDER BY tahun, jenis_kelamin) AS gender_id, jenis_kelamin, tahun,
    cases::BIGINT AS total_kasus, recovered::BIGINT AS total_sembuh,
    ((20000 * cases + of_year) // (2 * of_year))::BIGINT * 0.01 AS persentase_kasus,
    ((20000 * recovered + cases) // (2 * cases))::BIGINT * 0.01 AS persentase_sembuh
FROM (
    SELECT jenis_kelamin, tahun, sum(jumlah_kasus) AS cases, sum(jumlah_sembuh) AS recovered,
        sum(cases) OVER (PARTITION BY tahun) AS of_year
    FROM fact_adult
    GROUP BY jenis_kelamin, tahun
)
