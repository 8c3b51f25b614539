-- uses: all_reports
WITH spans AS (
    SELECT kode_kabupaten_kota, generate_series(min(tahun), max(tahun)) AS years
    FROM raw_cases
    WHERE kode_kabupaten_kota IS NOT NULL AND tahun BETWEEN 2010 AND 2025
    GROUP BY ALL
), expected AS (
    SELECT *, unnest(['raw_cases', 'raw_treated', 'raw_recovered', 'raw_successes', 'raw_suspects',
        'raw_deaths', 'raw_children']) AS table_name
    FROM (SELECT kode_kabupaten_kota, unnest(years)::INT AS tahun FROM spans)
), reported AS (
    SELECT DISTINCT table_name, kode_kabupaten_kota, tahun AS year
    FROM all_reports
    WHERE jumlah >= 0 AND tahun >= 2010
)
SELECT table_name, kode_kabupaten_kota, tahun, max(year) FILTER (year < tahun) AS last_reported_year
FROM expected LEFT JOIN reported USING (table_name, kode_kabupaten_kota)
GROUP BY ALL
HAVING count(*) FILTER (year = tahun) = 0
