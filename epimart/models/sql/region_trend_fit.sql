-- uses: yearly_case_totals
SELECT kode_kabupaten_kota, n::INT AS years_used, mean_kasus, xy / xx AS slope,
    CASE WHEN yy > 0 THEN if(xy / xx * xy / yy <= 1e-9, 0, xy / xx * xy / yy) END AS r_squared
FROM (
    SELECT kode_kabupaten_kota, count(*) AS n, avg(y) AS mean_kasus,
        n * sum(x * x) - sum(x) * sum(x) AS xx,
        n * sum(x * y) - sum(x) * sum(y) AS xy,
        n * sum(y * y) - sum(y) * sum(y) AS yy
    FROM (SELECT *, tahun::HUGEINT AS x, total_kasus::HUGEINT AS y FROM yearly_case_totals)
    GROUP BY kode_kabupaten_kota
)
WHERE n >= 3
