-- uses: allocated_fact_rows
WITH ranked AS (
    SELECT tahun, rank() OVER (PARTITION BY tahun ORDER BY sum(jumlah_kasus) DESC) AS place
    FROM allocated_fact_rows
    WHERE tahun >= 2015
    GROUP BY tahun, kode_kabupaten_kota
    HAVING sum(jumlah_kasus) > 10
)
SELECT facts.*, ifnull(mart_rows, 0) AS mart_rows, ifnull(rank_sum, 0)::BIGINT AS rank_sum
FROM (SELECT tahun, count(*) AS fact_rows, sum(COLUMNS('^jumlah_'))::BIGINT FROM allocated_fact_rows GROUP BY tahun) AS facts
LEFT JOIN (SELECT tahun, count(*) AS mart_rows, sum(place) AS rank_sum FROM ranked GROUP BY tahun) USING (tahun)
