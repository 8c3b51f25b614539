-- uses: all_reports
WITH regions AS (
    SELECT kode_kabupaten_kota, tahun,
        sum(jumlah) FILTER (table_name = 'raw_cases' AND jumlah > 0)::BIGINT AS n,
        sum(jumlah) FILTER (table_name = 'raw_deaths' AND jumlah >= 0)::BIGINT AS d
    FROM all_reports
    WHERE kode_kabupaten_kota IS NOT NULL AND tahun BETWEEN 2010 AND 2025
    GROUP BY ALL
    HAVING n IS NOT NULL AND d IS NOT NULL
), pooled AS (
    SELECT *, sum(d) OVER peers / sum(n) OVER peers AS m FROM regions WINDOW peers AS (PARTITION BY tahun)
), spread AS (
    SELECT *, sum(n * (d / n - m) ** 2) OVER peers / sum(n) OVER peers AS v,
        greatest(v - m / avg(n) OVER peers, 0) AS a
    FROM pooled
    WINDOW peers AS (PARTITION BY tahun)
)
SELECT kode_kabupaten_kota, tahun, n AS total_kasus, d AS total_meninggal, 100 * d / n AS raw_rate,
    100 * (m + if(a = 0, 0, a / (a + m / n)) * (d / n - m)) AS smoothed_rate
FROM spread
