-- uses: all_reports
SELECT ifnull(r.table_name, 'ALL') AS table_name, ifnull(tahun::TEXT, 'ALL') AS periode,
    count(*) AS row_count, count(DISTINCT kode_kabupaten_kota) AS regions
FROM all_reports AS r
WHERE kode_kabupaten_kota IS NOT NULL AND tahun BETWEEN 2010 AND 2025
GROUP BY CUBE (r.table_name, tahun)
HAVING count(*) > 0
