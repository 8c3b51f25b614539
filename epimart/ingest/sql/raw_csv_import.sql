-- uses: parsed_lines
SELECT file_id, line_no, target_table, try_cast(fields[1] AS BIGINT) AS id, fields[2] AS kode_provinsi,
    fields[3] AS nama_provinsi, fields[4] AS kode_kabupaten_kota, fields[5] AS nama_kabupaten_kota,
    if(width = 9, fields[6], NULL) AS kategori, try_cast(fields[width - 2] AS BIGINT) AS jumlah,
    fields[width - 1] AS satuan, try_cast(fields[width] AS INT) AS tahun
FROM parsed_lines
WHERE reason IS NULL
