-- uses: region_members
SELECT r.kode_provinsi, count(*) AS reports
FROM raw_cases JOIN region_members AS r USING (kode_kabupaten_kota)
GROUP BY ALL
