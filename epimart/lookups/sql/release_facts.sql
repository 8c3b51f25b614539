-- uses: release_rows
FROM release_rows
SEMI JOIN (FROM raw_cases_next WHERE nama_kabupaten_kota IS NOT NULL) USING (kode_kabupaten_kota)
