-- uses: region_members
SELECT kode_provinsi, nama_provinsi, kode_kabupaten_kota,
    ifnull(name, r.nama_kabupaten_kota) AS nama_kabupaten_kota,
    if(name <> r.nama_kabupaten_kota, r.nama_kabupaten_kota, NULL) AS previous_name
FROM region_members AS r LEFT JOIN (
    SELECT kode_kabupaten_kota, nama_kabupaten_kota AS name
    FROM raw_cases_next
    WHERE name IS NOT NULL
    GROUP BY kode_kabupaten_kota, name
    QUALIFY row_number() OVER (PARTITION BY kode_kabupaten_kota ORDER BY count(*) DESC, name) = 1
) USING (kode_kabupaten_kota)
