-- uses: fact_rows
SELECT ifnull(tahun::TEXT, 'ALL') AS periode,
    sum(if(kategori_usia = 'ANAK', jumlah_kasus, 0))::BIGINT AS child_cases,
    sum(if(kategori_usia = 'DEWASA', jumlah_kasus, 0))::BIGINT AS adult_cases,
    100 * child_cases / sum(jumlah_kasus) AS child_share,
    child_cases / nullif(adult_cases, 0) AS child_to_adult
FROM fact_rows
GROUP BY ROLLUP (tahun)
HAVING count(*) > 0
