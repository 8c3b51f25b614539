-- uses: fact_rows, region_members
SELECT measure, kode_kabupaten_kota, nama_kabupaten_kota,
    sum(amount) FILTER (tahun = 2010)::BIGINT AS y2010, sum(amount) FILTER (tahun = 2011)::BIGINT AS y2011,
    sum(amount) FILTER (tahun = 2012)::BIGINT AS y2012, sum(amount) FILTER (tahun = 2013)::BIGINT AS y2013,
    sum(amount) FILTER (tahun = 2014)::BIGINT AS y2014, sum(amount) FILTER (tahun = 2015)::BIGINT AS y2015,
    sum(amount) FILTER (tahun = 2016)::BIGINT AS y2016, sum(amount) FILTER (tahun = 2017)::BIGINT AS y2017,
    sum(amount) FILTER (tahun = 2018)::BIGINT AS y2018, sum(amount) FILTER (tahun = 2019)::BIGINT AS y2019,
    sum(amount) FILTER (tahun = 2020)::BIGINT AS y2020, sum(amount) FILTER (tahun = 2021)::BIGINT AS y2021,
    sum(amount) FILTER (tahun = 2022)::BIGINT AS y2022, sum(amount) FILTER (tahun = 2023)::BIGINT AS y2023,
    sum(amount) FILTER (tahun = 2024)::BIGINT AS y2024, sum(amount) FILTER (tahun = 2025)::BIGINT AS y2025,
    sum(amount)::BIGINT AS total
FROM (UNPIVOT fact_rows ON COLUMNS('^jumlah_') INTO NAME measure VALUE amount)
JOIN region_members USING (kode_kabupaten_kota)
GROUP BY GROUPING SETS ((measure, kode_kabupaten_kota, nama_kabupaten_kota), (measure))
